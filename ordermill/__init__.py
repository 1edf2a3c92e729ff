"""Extract, validate, snapshot and analyse an online shop's orders with PySpark."""

__version__ = "0.1.0"
