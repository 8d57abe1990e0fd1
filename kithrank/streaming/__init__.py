"""Structured Streaming jobs that keep tables up to date. Results do not depend on batch boundaries or restarts."""
