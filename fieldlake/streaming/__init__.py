"""Structured Streaming jobs whose results do not depend on micro-batch boundaries or restarts."""
