"""Spark jobs that extract, clean and analyse the activity of organisations on a code-hosting service."""

__version__ = "0.1.0"
