"""Statistical models trained on bar data."""
