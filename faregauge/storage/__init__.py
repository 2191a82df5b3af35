"""Catalog tables, scratch space and progress markers on the cluster's shared storage."""
