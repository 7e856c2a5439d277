"""Streaming jobs that keep reports current as feed rows arrive."""
