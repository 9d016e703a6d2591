"""End-to-end jobs over stored tables: the medallion pipeline, its gold tables, and table maintenance."""
