"""Churn analytics on Apache Spark: build features, models, scores and drift reports from activity logs."""

__version__ = "0.1.0"
