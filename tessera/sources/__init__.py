"""Readers: stored tables and raw text inputs, with declared schemas."""

from tessera.sources.tables import read_table, stream_table
from tessera.sources.text import (
    read_feed_lines,
    read_lines,
    read_page_dump_lines,
)

__all__ = [
    "read_feed_lines",
    "read_lines",
    "read_page_dump_lines",
    "read_table",
    "stream_table",
]
