"""Statistical models trained on the stored history."""
