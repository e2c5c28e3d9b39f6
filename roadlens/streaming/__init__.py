"""Structured Streaming jobs: event store sink, live dashboard, frame detection."""
