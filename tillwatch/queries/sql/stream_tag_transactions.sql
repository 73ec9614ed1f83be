SELECT seq_no, customer, merchant, amount,
       EXISTS (FROM gold_detections AS gold WHERE actiontype = 'UPGRADE'
               AND gold.merchant = silver.merchant AND gold.customer = silver.customer) AS is_upgrade,
       EXISTS (FROM gold_detections AS gold WHERE actiontype = 'CHILD'
               AND gold.merchant = silver.merchant AND gold.customer = silver.customer) AS is_child,
       EXISTS (FROM gold_detections AS gold WHERE actiontype = 'DEI-NEEDED'
               AND gold.merchant = silver.merchant) AS dei_needed
FROM silver
