"""Training, persistence, inference and evaluation of forecasting models."""
