"""Bronze, silver and gold tables of vehicle consumption data, built with PySpark."""

__version__ = "0.1.0"
