"""Build a point-of-sale fact table on Spark and validate it against an existing warehouse."""

__version__ = "0.1.0"
