"""Incremental table updates from incoming sales, purchases and invoices."""
