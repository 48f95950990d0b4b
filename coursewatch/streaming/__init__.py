"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, so late data is never dropped. Once a stream has caught up, its
output is the same regardless of arrival order, batch size and number of restarts.
"""
