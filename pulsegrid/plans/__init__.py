"""The named monitoring jobs. Each public job takes ``(spark, data_dir)``."""
