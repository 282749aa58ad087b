"""Column expressions shared by the checks; all are built-in Spark functions."""
