"""Spark jobs that turn an online shop's API responses into an order-line warehouse."""

__version__ = "0.1.0"
