"""Named jobs. Each takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
