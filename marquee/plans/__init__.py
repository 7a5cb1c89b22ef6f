"""Named queries. Each is a function ``(spark, tables_dir) -> DataFrame`` over the input tables."""
