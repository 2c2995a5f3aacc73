"""Training, evaluation, registration and serving of forecast models."""
