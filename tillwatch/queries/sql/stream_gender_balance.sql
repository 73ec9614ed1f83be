SELECT *, f_customers > 100 AND f_customers < m_customers AS dei_needed FROM genders WHERE m_customers + f_customers > 0
