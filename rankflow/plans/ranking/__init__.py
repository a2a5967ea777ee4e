"""Jobs that rank the ads of each display."""
