"""Structured Streaming jobs over the landing folder.

Files land in the landing folder over time. A file stream picks them up;
each micro-batch is parsed with every file's own header and written under its
batch id, so a restarted stream that replays a batch rewrites the same folder
instead of appending twice. Downstream, a stateful windowed aggregation with a
watermark counts records per landing hour.
"""
