"""Named jobs: each takes (spark, data_dir) with the input tables as Parquet in data_dir."""
