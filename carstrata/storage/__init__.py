"""Atomic writes to plain Parquet directories, so jobs can be safely interrupted at any time.

Spark writes to a hidden staging directory, which is then renamed into place, so readers never see a partial
write. Committed files are never overwritten or deleted; only a withdrawal moves them aside.
"""
