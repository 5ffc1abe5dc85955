"""Model training, tuning, persistence and scoring."""
