"""clickwise: clickstream behavior analytics on Spark.

Cleans raw behavior log messages, gates them by a blacklist that changes over
time, keeps traffic counters, a user table with exact online counts, and the
dashboard read model, using DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
