"""Flight-arrival analytics on Apache Spark, from provider responses to dashboard marts."""

__version__ = "0.1.0"
