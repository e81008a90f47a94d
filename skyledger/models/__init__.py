"""Models trained on the observation table."""
