"""Bike-share availability and rebalancing analytics on Spark.

Station feeds land as raw GBFS documents or as an appended snapshot history.
The package turns them into validated snapshots, per-station drain rates and
time-to-empty estimates, dispatch alerts, zone health, system KPIs, an hourly
ingestion audit and data-quality checks.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own operators, so
Catalyst plans, prunes and pushes down the whole chain.
"""

from velodock.config import PipelineConfig, Zone, DEFAULT_ZONES

__all__ = ["PipelineConfig", "Zone", "DEFAULT_ZONES"]
