"""End-to-end jobs. Each job takes (spark, data_dir) and returns a DataFrame."""
