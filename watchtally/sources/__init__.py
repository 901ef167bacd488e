"""Data sources and sinks. This package never deletes or overwrites files."""
