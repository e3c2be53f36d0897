"""Readers for the rating log, raw text exports and saved factor models."""
