"""Jobs of the sales build. Each public job takes ``(spark, data_dir)`` where
``data_dir`` is a folder holding the three raw inputs as Parquet tables
(``sales_feed``, ``landing_files``, ``rate_payloads``) and returns a DataFrame."""
