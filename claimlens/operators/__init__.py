"""Domain-free analytic operators over DataFrames."""
