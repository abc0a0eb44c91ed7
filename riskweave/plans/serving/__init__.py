"""Validate requests, score them with the served model and explain the scores."""
