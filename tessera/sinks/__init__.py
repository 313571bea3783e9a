"""Writers for the text forms of results."""

from tessera.sinks.text import (
    NULL_TEXT,
    write_delimited,
    write_graph_state,
    write_metrics,
    write_predictions,
    write_ranking,
)

__all__ = [
    "NULL_TEXT",
    "write_delimited",
    "write_graph_state",
    "write_metrics",
    "write_predictions",
    "write_ranking",
]
