"""Classifiers that predict course completion from a user's first days of activity."""
