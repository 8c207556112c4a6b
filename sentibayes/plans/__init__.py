"""Ready-made jobs and reports over the project's tables, each a function of
``(spark, tables_dir)`` that returns a DataFrame."""
