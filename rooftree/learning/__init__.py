"""Regression model training, validation and inference, plus clustering."""
