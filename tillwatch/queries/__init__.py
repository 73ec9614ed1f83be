"""Predefined jobs over a folder of archived tables. Each takes `(spark, data_dir)` and returns a DataFrame.

The folder contains `raw_transactions`, `chunk_files`, `audit_log`, `pending_detections` and
`gold_detections`, each as `<name>.parquet`. Jobs that persist data write to new scratch folders
and return the data read back from them.
"""
