"""Reports on data quality issues and their impact on silver and gold."""
