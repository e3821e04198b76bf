"""A medallion-architecture data lake for a paginated brewery directory, built on PySpark."""

__version__ = "0.1.0"
