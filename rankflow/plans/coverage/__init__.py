"""Jobs that check input data quality and how well the training set covers the test set."""
