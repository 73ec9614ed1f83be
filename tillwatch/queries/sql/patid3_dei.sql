SELECT 'PatId3' AS patternid, 'DEI-NEEDED' AS actiontype, '' AS customer, merchant, m_customers, f_customers
FROM genders WHERE f_customers > 100 AND f_customers < m_customers
