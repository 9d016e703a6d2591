"""Data sources: the landing folder, the CSV catalogue, the bronze tables and complete datasets."""
