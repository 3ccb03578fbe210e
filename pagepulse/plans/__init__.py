"""End-to-end jobs over the telemetry tables, each a function of
``(spark, tables_dir)`` returning a DataFrame, built from the operators."""
