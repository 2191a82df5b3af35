"""Core fare analytics, implemented as DataFrame transformations.

By convention, ``fares`` and ``snapshots`` are cleaned data, ``raw_fares`` and ``raw_snapshots``
are raw input, and ``scores`` is the output of :func:`faregauge.operators.scoring.score_deals`.
Pass baselines as a materialized table: they can only be broadcast if their size is known.
"""
