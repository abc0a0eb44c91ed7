"""Decide when a deployed model needs retraining."""
