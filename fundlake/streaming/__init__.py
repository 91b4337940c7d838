"""Restartable Structured Streaming ingests.

Each stream keeps its progress in a checkpoint folder, so stopping and
restarting resumes without losing or repeating input. Results are stated
over the sink once all available input has been processed
(``trigger(availableNow=True)``).
"""
