"""Structured Streaming jobs: payment intake, validation, screening and live aggregates."""
