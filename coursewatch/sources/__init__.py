"""Data sources: stored logs, incoming CSV files and historical model scores."""
