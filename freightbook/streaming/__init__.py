"""Structured Streaming jobs for the feed.

Each job stores all its state under one root folder. ``advance`` processes the available data and
then stops, so a job can run in a loop or from a scheduler, and a new process resumes where the
previous one stopped. No job uses a watermark: files can arrive weeks late and must not be dropped.
"""
