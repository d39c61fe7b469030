"""End-to-end jobs. Each public job takes a session and the folder that
holds its input tables (one Parquet table per name) and returns a DataFrame;
jobs that write take their output locations as arguments or make fresh
folders under the shared checkpoint root."""
