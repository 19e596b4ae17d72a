"""Games catalogue ingestion, cleaning and sales analysis."""
