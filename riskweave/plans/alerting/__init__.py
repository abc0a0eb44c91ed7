"""Processing of fired alerts: history, inhibition, routing, grouping and webhook handling."""
