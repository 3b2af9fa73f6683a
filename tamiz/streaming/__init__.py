"""Incremental jobs on Structured Streaming.

Each call processes all available files in the source table's directory and stops. Calling it again
with the same `out_dir` resumes from the checkpoint with exactly-once semantics.
"""
