"""Structured Streaming jobs. Each job checkpoints its progress and resumes on restart."""
