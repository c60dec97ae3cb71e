"""Validation, metric resolution and response generation for batches of analytical requests."""
