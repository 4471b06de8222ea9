"""Ledger reports built directly from the source tables, counting each purchase, sale and invoice once."""
