"""Column expressions. None requires a shuffle, so all of them also work on streaming DataFrames."""
