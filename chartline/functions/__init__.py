"""Column expressions: every function here takes columns and gives a column."""
