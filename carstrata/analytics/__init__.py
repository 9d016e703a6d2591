"""Vehicle market analytics that supplement the three gold tables."""
