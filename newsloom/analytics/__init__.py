"""Reports and analyses. Each takes DataFrames from any source and returns a DataFrame."""
