"""Structured Streaming jobs: topic source, stores, replay and stateful views."""
