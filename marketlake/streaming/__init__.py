"""Structured Streaming jobs over arriving order and item files.

Each job reads a landing folder as a file stream with a declared schema,
keeps its progress (and any aggregation state) in a checkpoint stored next
to its output, and can be stopped and restarted at any point: files already
committed are not read again and results are replaced, not appended twice.
"""
