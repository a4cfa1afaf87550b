"""Named analytics jobs, each ``fn(spark, data_dir) -> DataFrame``."""
