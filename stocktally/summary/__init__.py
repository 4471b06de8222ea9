"""The vendor and product summary used by all downstream analyses, and its data quality audits."""
