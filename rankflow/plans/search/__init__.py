"""Product search relevance jobs."""
