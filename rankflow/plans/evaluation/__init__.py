"""Jobs that evaluate rankings on holdout displays."""
