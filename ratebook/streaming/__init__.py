"""Incremental landing of history files as they arrive, with Structured Streaming."""

from ratebook.streaming.landing import land_history_stream

__all__ = ["land_history_stream"]
