"""Structured Streaming jobs over landing folders."""

from recordlake.streaming.incremental import (
    curate_drop_stream,
    curate_landing_stream,
    ingest_content_stream,
    ingest_landing_stream,
    read_curated_pool,
)

__all__ = ["curate_drop_stream", "curate_landing_stream", "ingest_content_stream", "ingest_landing_stream", "read_curated_pool"]
