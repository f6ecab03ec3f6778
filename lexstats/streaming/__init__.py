"""Structured Streaming statistics with per-word state and an idempotent change log."""
