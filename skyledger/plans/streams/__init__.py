"""Streaming jobs that run until the stored topics are fully consumed."""
