"""Warehouse ETL jobs: landed files -> staging -> modeled trips -> star schema."""

from hailhouse.warehouse.store import Warehouse

__all__ = ["Warehouse"]
