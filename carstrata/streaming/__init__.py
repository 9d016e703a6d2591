"""Restartable streaming jobs that update tables incrementally."""
