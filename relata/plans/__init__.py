"""Named queries and batch jobs, each a function of ``(spark, data_dir)``."""
