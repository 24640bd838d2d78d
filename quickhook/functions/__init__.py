"""Column expressions shared by the features, models and reports."""
