"""Spark jobs that turn landed end-of-day market data into a point-in-time equity research panel."""

from panelwright.plans.datasets import Datasets
from panelwright.session import build_session
from panelwright.store import Store

__all__ = ["Datasets", "Store", "build_session"]
