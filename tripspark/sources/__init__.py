"""Readers and writers of trip data, model inputs and the prediction log."""
