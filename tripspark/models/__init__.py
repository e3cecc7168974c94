"""Training, saving and scoring of the trip-duration models."""
