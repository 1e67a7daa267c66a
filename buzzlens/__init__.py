"""Engagement analytics for social-media harvests on Apache Spark.

The package ingests raw harvest files, protects identifier columns, totals activity and
engagement per account, flags accounts whose engagement is far above the mean, and
publishes the results to files or a JDBC database, as batch jobs or as Structured
Streaming refreshes. Every step is a DataFrame transformation built from Spark's own
functions.
"""

__version__ = "0.1.0"
