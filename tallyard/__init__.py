"""Product analytics and experimentation on Apache Spark."""

__version__ = "0.1.0"
