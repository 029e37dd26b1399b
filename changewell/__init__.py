"""Ingest and analyse streams of wiki change events with Apache Spark.

Events move through four stages: captured feed, topic, raw table and hourly report.
The README describes each stage and the analyses built on them.
"""

__version__ = "0.1.0"
