SELECT seq_no, load_no, customer, gender, merchant, amount FROM silver
