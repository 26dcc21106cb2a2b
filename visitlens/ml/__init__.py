"""Boosted-tree revenue models on Spark MLlib, their scores and importances."""
