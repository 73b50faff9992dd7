"""Builders for test input, and helpers for comparing results."""
