"""Prepare model input from merged transactions: splitting, feature engineering, imputation and encoding."""
