"""Batch jobs that move data between exports, topics and stored tables."""
