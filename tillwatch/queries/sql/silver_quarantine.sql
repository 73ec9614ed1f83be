SELECT seq_no, raw.load_no,
       CASE WHEN coalesce(trim(silver.merchant, ' '), '') = '' THEN 'no_merchant'
            WHEN coalesce(trim(silver.customer, ' '), '') = '' THEN 'no_customer'
            WHEN coalesce(trim(raw.amount, ' '), '') = '' THEN 'no_amount'
            WHEN silver.amount IS NULL THEN 'bad_amount' END AS reason,
       raw.customer, raw.merchant, raw.amount
FROM raw_transactions AS raw JOIN silver USING (seq_no) WHERE reason IS NOT NULL
