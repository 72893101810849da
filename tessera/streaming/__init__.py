"""Structured Streaming jobs: the rating feed appended to layouts, and running
pickup counts per zone and per space-time cell.

Every stream keeps its progress in a checkpoint folder, so a stopped query
resumes from its last committed batch. Writes are keyed by the batch id and
replace only that batch's output, so a batch replayed after a failure never
counts twice.
"""
