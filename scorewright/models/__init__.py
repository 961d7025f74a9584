"""Statistical models fitted to the observations and scores."""
