"""Readers for the raw inputs, each with a declared schema."""
