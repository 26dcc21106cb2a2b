"""visitlens: web-session analytics and per-visitor revenue prediction on Spark.

The package turns raw session exports (one row per visit, nested records as
JSON text) into cleaned tables, profiles, per-session features, category
encodings, fold splits, boosted-tree models and per-visitor predictions.
Every step is a function from DataFrame to DataFrame, so Catalyst plans the
whole chain and the work runs on the cluster.
"""

__version__ = "0.1.0"
