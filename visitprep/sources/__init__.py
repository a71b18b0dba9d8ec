"""Read source files and tables, and publish results."""
