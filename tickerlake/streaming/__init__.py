"""Structured Streaming jobs: folder syncs, a live gold table, change feeds and message landing.

Every stream keeps a checkpoint, so a restart resumes where the last committed micro-batch ended
and no file or message is applied twice.
"""
