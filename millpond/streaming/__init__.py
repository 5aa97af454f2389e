"""Structured Streaming jobs: landing, alerts, hourly means and current order state."""
