"""Spark analytics for an operator of residential estates, referred to as courts."""

__version__ = "0.1.0"
