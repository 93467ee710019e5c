"""Structured Streaming jobs: counts, publishing and harvesting while input arrives.

Each job reads files as they appear in a folder, keeps its progress in a checkpoint
location, and writes its result so that a restart from the checkpoint neither loses
nor repeats input rows.  ``trigger_once=True`` processes what is there and stops.
"""
