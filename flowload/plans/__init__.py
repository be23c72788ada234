"""Complete flows, each a function ``(spark, source_dir) -> DataFrame`` over ``<table>.parquet`` files."""
