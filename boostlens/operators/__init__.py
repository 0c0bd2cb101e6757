"""Table operators: filters, lookups, dedup, numbering, allocation, checks."""
