"""Readers for the shop's exports and crash-safe writers for results."""
