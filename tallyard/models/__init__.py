"""Model fitting. Spark aggregates the data or runs MLlib on it; NumPy is only used on small summaries."""
