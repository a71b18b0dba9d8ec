"""DataFrame operators and Spark ML stages, parameterized by column name and free of clinic-specific logic."""
