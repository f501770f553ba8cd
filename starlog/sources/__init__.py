"""Readers for the rating log, the catalogue and their raw text and zip deliveries."""
