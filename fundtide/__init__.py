"""Spark jobs for analyzing the drivers of investment fund inflows and outflows."""

__version__ = "0.1.0"
