"""Structured Streaming jobs over landed status files."""

from velodock.streaming.alerts import live_alerts, read_live_alerts
from velodock.streaming.ingest import stream_ingest, status_stream_rows

__all__ = ["live_alerts", "read_live_alerts", "stream_ingest", "status_stream_rows"]
