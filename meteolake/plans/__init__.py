"""The jobs and reports, each a function of input DataFrames or of (spark, base_dir)."""
