"""Reading raw sources and lookups, and writing marts."""
