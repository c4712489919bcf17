"""Graph algorithms over DataFrames of edges."""
