"""Skew-tolerant quantiles, running aggregates, rankings and joins."""
