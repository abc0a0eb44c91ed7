"""Evaluate candidate models on held-out scores and release the best one."""
