"""End-to-end pipelines from raw input to a decision."""
