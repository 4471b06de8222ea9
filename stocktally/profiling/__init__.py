"""Data profiling: table and column profiles, distributions, correlations and sketches."""
