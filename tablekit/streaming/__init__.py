"""Incremental loads with Structured Streaming: rows arrive in files, the table stays current."""

from tablekit.streaming.keyed_load import run_keyed_stream

__all__ = ["run_keyed_stream"]
