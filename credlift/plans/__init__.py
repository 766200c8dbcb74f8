"""End-to-end jobs over a folder of tables: ``job(spark, data_dir) -> DataFrame``."""
