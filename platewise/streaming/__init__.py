"""Structured Streaming jobs that incrementally update stored tables as rows and files arrive.

Each job takes streams from ``read_stream`` and a directory for its tables and checkpoints.
A job restarted with the same directory resumes from its checkpoint. Uploads can be weeks late,
so no job sets a watermark or drops late data.
"""
