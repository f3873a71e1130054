"""Jobs: each public ``(spark, input_dir)`` function reads input tables and returns a DataFrame."""
