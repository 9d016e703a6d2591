"""CSV validation, editions and history of the vehicle specification catalogue."""
