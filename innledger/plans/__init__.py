"""Jobs that write tables: loads, corrections and the warehouse refresh."""
