"""Jobs that decode displays and documents and join them to the shows."""
