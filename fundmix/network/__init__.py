"""Graph algorithms on DataFrames, and the fund-of-funds analyses built on them."""
