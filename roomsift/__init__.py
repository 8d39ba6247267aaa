"""Spark jobs that filter rental posts and listings for rooms offered directly by their owners."""

__version__ = "0.3.0"
