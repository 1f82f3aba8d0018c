"""Plans wire input tables to operators. Each public runner takes ``(spark, folder)`` and returns a DataFrame."""
