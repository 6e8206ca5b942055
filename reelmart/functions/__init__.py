"""Column functions for cleaning supplier text, using only built-in Spark expressions."""
