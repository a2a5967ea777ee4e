"""Jobs that compute and maintain click rates."""
