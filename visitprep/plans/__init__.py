"""Treatment record pipelines composed from the operators. They take DataFrames and return DataFrames and models."""
