"""Jobs: the passenger ETL, the strict typed load, the roster ingest, table
management and the reports. Each public job function takes ``(spark, base_dir)``
where ``base_dir`` holds the landed tables as Parquet."""
