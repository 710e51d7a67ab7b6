"""Streaming jobs that run until the stored backlog is fully processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwright import tables
from panelwright.sources.records import filter_by_data_type
from panelwright.store import Store
from panelwright.streaming import bars, months

NUM_BATCHES = 3
