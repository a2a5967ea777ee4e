"""Feature engineering, training and scoring jobs for the click model."""
