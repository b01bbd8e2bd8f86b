"""Analytics jobs. Each public job takes (spark, data_dir) and returns a DataFrame;
the `*_frame` functions hold the logic on DataFrames so batch and streaming share it."""
