"""Structured Streaming versions of the load and report jobs.

Each ``start_...`` function takes a streaming DataFrame and a folder for the job's tables and
checkpoints. Restarting a job with the same folder resumes it with exactly-once semantics.
"""
