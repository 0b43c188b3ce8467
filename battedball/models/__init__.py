"""Training, tuning, persistence and explainability for the outcome models."""
