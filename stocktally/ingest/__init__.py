"""Strict CSV ingestion: every line is either parsed into a typed row or rejected with a reason."""
