"""Structured Streaming jobs: the streaming sync and the streaming weekly summary."""
