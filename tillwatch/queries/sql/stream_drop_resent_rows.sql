SELECT seq_no, load_no, customer, gender, merchant, amount FROM silver WHERE seq_no IN (
    SELECT first(seq_no ORDER BY load_no, seq_no) FROM raw_transactions
    GROUP BY step, customer, age, gender, zipcodeori, merchant, zipmerchant, category, amount, fraud
)
