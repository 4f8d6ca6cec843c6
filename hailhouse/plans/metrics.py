"""Query execution time and file scan metrics."""

import time
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

_SCAN_METRICS = ("numFiles", "filesSize", "numOutputRows")


class QueryMetrics(NamedTuple):
    """``files`` and ``file_bytes`` reflect partition pruning; ``rows_read`` also reflects min/max skipping."""

    seconds: float
    files: int
    file_bytes: int
    rows_read: int
    plan: str


def run_with_metrics(df: DataFrame, table_path: str) -> tuple[int, QueryMetrics]:
    """Execute a query without collecting it. Return its row count and metrics for scans of ``table_path``."""
    # An already executed plan would reuse its file listing and shuffle output, so measure a new one.
    # PySpark has no EXPLAIN ANALYZE, so read the metrics from the executed plan.
    execution = df.selectExpr("*")._jdf.queryExecution()
    start_time = time.perf_counter()
    row_count = execution.toRdd().count()
    elapsed_seconds = time.perf_counter() - start_time
    plan = execution.executedPlan()
    scans = [
        scan
        for scan in _iter_file_scans(plan)
        if scan.relation()
        .location()
        .rootPaths()
        .head()
        .toString()
        .startswith(f"{table_path}/")
    ]
    scan_totals = (
        sum(scan.metrics().apply(name).value() for scan in scans)
        for name in _SCAN_METRICS
    )
    return row_count, QueryMetrics(elapsed_seconds, *scan_totals, plan.toString())


def _iter_file_scans(node) -> Iterator:
    """Yield an executed plan's file scans, unwrapping AQE nodes, which do not expose their subplans as children."""
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _iter_file_scans(node.executedPlan())
    elif node_type.endswith("QueryStageExec"):
        yield from _iter_file_scans(node.plan())
    else:
        children = node.children()
        for index in range(children.size()):
            yield from _iter_file_scans(children.apply(index))
