"""Shared utilities for corpus operators: Arrow batches, words, vectors, tiles and components."""
