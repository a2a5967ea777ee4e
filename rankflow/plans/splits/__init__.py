"""Jobs that split labelled impressions into training and validation sets."""
