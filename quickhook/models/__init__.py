"""Training, persistence and scoring for the win, runs and pitching-change models."""
