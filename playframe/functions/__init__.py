"""Column expression helpers. Each takes and returns `Column`s and uses only built-in Spark functions."""
