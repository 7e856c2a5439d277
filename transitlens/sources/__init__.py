"""Raw feed readers and layer writers."""

from transitlens.sources.feeds import raw_feed_summary, read_feed, read_raw_feeds
from transitlens.sources.layers import (
    load_star_schema,
    output_root,
    read_table,
    run_root,
    table_listing,
    write_table,
)

__all__ = [
    "load_star_schema",
    "output_root",
    "raw_feed_summary",
    "read_feed",
    "read_raw_feeds",
    "read_table",
    "run_root",
    "table_listing",
    "write_table",
]
