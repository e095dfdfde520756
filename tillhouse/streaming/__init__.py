"""Structured Streaming jobs that incrementally update lake tables as rows arrive.

The jobs use no watermarks, because sales can arrive months late and must still be counted. Writes are keyed by
batch and idempotent, so a batch retried after a restart overwrites its earlier attempt. Each job returns a
``DataStreamWriter``: choose a trigger and call ``start``.
"""
