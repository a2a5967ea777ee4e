"""Historical data for ranking, and feature tables for the click, relevance and outcome models."""
