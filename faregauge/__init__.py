"""Airfare analytics on Spark: score prices against route and season baselines."""

__version__ = "0.1.0"
