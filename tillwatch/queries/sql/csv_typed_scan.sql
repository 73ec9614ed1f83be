SELECT * FROM typed_bronze
