"""trendwise: trending-topic detection on Spark, for tables and streams.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (readers, message codec, lake), ``plans`` (named
jobs and services) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
