WITH known AS (
    SELECT *, count(DISTINCT gender) OVER (PARTITION BY customer, merchant) AS genders_here
    FROM silver WHERE customer IS NOT NULL AND gender IN ('M', 'F')
)
SELECT customer, count(*) FILTER (gender = 'M') AS m_rows, count(*) FILTER (gender = 'F') AS f_rows,
       arg_max(gender, seq_no) AS latest_gender,
       count(DISTINCT merchant) FILTER (genders_here = 2) AS merchants_affected
FROM known GROUP BY customer HAVING m_rows > 0 AND f_rows > 0
