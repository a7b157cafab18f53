"""Data quality audits for inputs, value sets and scores. Each returns its findings as a DataFrame."""
