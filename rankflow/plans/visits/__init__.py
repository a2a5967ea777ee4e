"""Jobs that match impressions to landing-page visits."""
