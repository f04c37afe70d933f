"""Cleaning the raw exports and joining them into the order fact table."""
