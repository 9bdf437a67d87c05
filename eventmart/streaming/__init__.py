"""Structured Streaming jobs: broker topics to the stage, and windowed counts."""
