"""One complete run over all stores: collect, export, merge into the warehouse, purge.

Each step changes its tables and notes its end in one record, so a run that breaks off goes on with
the step it had reached.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import lake as LK
from stratus.plans import collection, loading, operations
from stratus.plans.defaults import COLLECTION_RUN
from stratus.sources import tables as T
from stratus.sources.lake import run_folder
from stratus.sources.store import TableStore, folder_exists

log = logging.getLogger(__name__)


def _counts(stage: str, row: dict) -> list[tuple[str, str, int]]:
    return [(stage, name, value) for name, value in row.items() if isinstance(value, int)]


def _finish(store: TableStore, lake_root: str, cycle: dict) -> list[tuple[str, str, int]]:
    """The steps that a collected run still needs."""
    run_time, counts = cycle["run_time"], []
    if cycle["done"] == "collected":
        export = store.notes().get("export")
        if export and export["run_time"] != run_time:
            operations.finish_export(store, lake_root, export)
            export = None
        export = export or operations.open_export(store, run_time)
        cycle = {**cycle, "done": "exported", "part": export["part"]}
        result = operations.finish_export(store, lake_root, export, purge=False, cycle=cycle)
        counts += _counts("exported", {**result.stats.first().asDict(), "deleted_docs": None})
    if cycle["done"] == "exported":
        folder = run_folder(lake_root, run_time, cycle["part"])
        exported = operations.read_lake_run(store.spark, folder if folder_exists(store.spark, folder) else None)
        rows, _ = LK.accepted_and_rejected(exported)
        cycle = {**cycle, "done": "merged"}
        counts += _counts("merged", loading.merge_job(store, rows, loading.LAKE_MERGE_ORDER, cycle=cycle).first().asDict())
    purged = operations.purge_job(store, run_time, cycle={**cycle, "done": "purged"})
    return counts + _counts("purged", purged.first().asDict())


def cycle_job(store: TableStore, lake_root: str, responses: DataFrame, run_time: str) -> DataFrame:
    """Carry out one run, or the rest of one that broke off; returns (stage, metric, value) counts.

    The run exports every document whose job has a usable reply in ``responses`` or waited for export
    before. Only exported documents are purged, after the warehouse has them. A run of another time that
    broke off after collecting is finished first.
    """
    cycle = store.notes().get("cycle")
    counts: list[tuple[str, str, int]] = []
    unfinished = cycle is not None and cycle["done"] != "purged"
    if unfinished:
        counts += _finish(store, lake_root, cycle)
    if not unfinished or cycle["run_time"] != run_time:
        cycle = {"run_time": run_time, "done": "collected"}
        stats = collection.collect_job(store, responses, run_time, cycle=cycle)
        counts += _counts("collected", {**stats.where("worker_id is null").first().asDict(), "worker_id": None})
        counts += _finish(store, lake_root, cycle)
    for stage, metric, value in counts:
        log.info("%s %s: %s %d", run_time, stage, metric, value)
    return store.spark.createDataFrame(counts, "stage string, metric string, value long")


def run_full_cycle(spark: SparkSession, root: str, run_time: str = COLLECTION_RUN) -> DataFrame:
    """The warehouse after a complete run over the given replies and stores."""
    store = loading.warehouse_over(spark, root, "cycle", "staged", "ledger")
    cycle_job(store, store.path("lake"), T.responses(spark, root), run_time)
    return store.read("readings").select(*schemas.OBSERVATION_COLUMNS)


_MILLISECONDS = ", ".join(f"date_trunc('millisecond', {c}) AS {c}" for c in schemas.LAKE_TIMESTAMP_COLUMNS)
_EXPORTED = f"""
SELECT {loading._OBS} FROM (SELECT * REPLACE ({_MILLISECONDS}) FROM ({collection.COLLECT_OBSERVATIONS_SQL}) c)
WHERE job_id IN (SELECT job_id FROM responses r WHERE {collection._usable_sql()})
   OR job_id IN (SELECT job_id FROM {operations._CURRENT} WHERE status = 'staged')
"""
RUN_FULL_CYCLE_SQL = loading._merge_sql(_EXPORTED, loading._LAKE_ORDER)
