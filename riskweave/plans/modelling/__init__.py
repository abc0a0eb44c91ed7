"""Train, compare and explain fraud models."""
