"""Column expressions for text, numbers, money, dates and JSON, using only built-in Spark functions."""
