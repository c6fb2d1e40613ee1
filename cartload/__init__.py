"""Marketplace analytics on Spark: from raw exports to a validated star schema and reports."""

from cartload.dashboard.selection import Selection
from cartload.models.warehouse import Warehouse
from cartload.session import create_session
from cartload.storage.store import Store

__all__ = ["Selection", "Store", "Warehouse", "create_session"]
