"""Column expressions: arithmetic, text, dates, labels and Student's t distribution."""
