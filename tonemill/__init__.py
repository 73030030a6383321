"""Sentiment scoring, classifier training and dashboards for streams of short texts, on Spark."""

__version__ = "0.1.0"
