"""DataFrame operators: each takes and returns DataFrames, shared by batch and streams."""
