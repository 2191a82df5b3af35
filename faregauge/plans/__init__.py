"""End-to-end pipelines, each a function taking a SparkSession and an input data directory.

Plans combine readers, operators and jobs and return the result as a DataFrame. Tables are written
to a scratch warehouse, so running a plan has no persistent side effects. Plans expressible in SQL
have a reference ``.sql`` file of the same name; see :mod:`faregauge.plans.catalog`.
"""
