"""General-purpose DataFrame operators that stay distributed where Spark's built-in equivalent would use a single task."""
