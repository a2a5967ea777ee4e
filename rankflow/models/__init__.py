"""Training and scoring of the click, relevance and outcome models."""
