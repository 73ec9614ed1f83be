WITH actions AS (
    SELECT merchant,
           count(DISTINCT customer) FILTER (actiontype = 'UPGRADE') AS upgrade_customers,
           count(DISTINCT customer) FILTER (actiontype = 'CHILD') AS child_customers,
           bool_or(actiontype = 'DEI-NEEDED') AS dei_needed
    FROM stored_detections WHERE merchant IS NOT NULL GROUP BY merchant
),
flagged AS (
    SELECT DISTINCT merchant, customer, true AS is_flagged
    FROM stored_detections WHERE actiontype IN ('UPGRADE', 'CHILD')
),
trade AS (SELECT * FROM silver LEFT JOIN flagged USING (merchant, customer))
SELECT actions.*, count(seq_no) AS total_txns, count(is_flagged) AS flagged_txns,
       coalesce(sum(amount) FILTER (is_flagged), 0) AS flagged_amount
FROM actions LEFT JOIN trade USING (merchant) GROUP BY ALL
