"""Drift detection for recent transactions and live inputs, measured against the baseline."""
