"""The job ledger: an append-only log of (seq, job_id, status, logged_at).

It replaces work queues: a job's current stage is the status of its row with the largest
``seq``. Latest-per-job is an aggregate over ``max(struct(seq, ...))``, which Spark combines
map-side, so a job key that repeats millions of times never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.keyed import with_later_min, with_neighbours
from stratus.functions.ranking import with_position
from stratus.functions.stats import exact_mean
from stratus.functions.time import hour_ceiling, hour_start, ntz, seconds_between

# Rows per neighbour-lookup block along ``seq``; bounds any window partition to this size.
SEQ_BLOCK = 1_000_000

# Moves a job may make, from its previous status (None for its first row) to the next one.
ALLOWED_MOVES = {
    None: ["requested"],
    "requested": ["staged", "fetch_failed", "requested"],
    "staged": ["staged", "exported", "export_failed", "requested"],
    "export_failed": ["staged", "requested"],
    "exported": ["purged", "requested"],
    "purged": ["requested"],
    "fetch_failed": ["requested"],
}


def job_status(ledger: DataFrame) -> DataFrame:
    """Current stage of every job, its last row and how often it was requested."""
    out = ledger.groupBy("job_id").agg(
        F.max(F.struct("seq", "status", "logged_at")).alias("last"),
        F.count_if(F.col("status") == "requested").alias("requested_count"),
    )
    return out.select(
        "job_id",
        F.col("last.status").alias("status"),
        F.col("last.seq").alias("last_seq"),
        F.col("last.logged_at").alias("last_logged_at"),
        F.col("requested_count").cast("bigint"),
    )


def status_as_of(ledger: DataFrame, instant: str | Column) -> DataFrame:
    """Each job's stage at ``instant``: its largest-seq row logged at or before it."""
    t = ntz(instant) if isinstance(instant, str) else instant
    return job_status(ledger.where(F.col("logged_at") <= t)).select("job_id", "status", "last_seq")


def jobs_in_stage(ledger: DataFrame, stage: str) -> DataFrame:
    """Jobs whose current stage is ``stage``, with the seq of the row that put them there."""
    return job_status(ledger).where(F.col("status") == stage).select("job_id", "last_seq", "last_logged_at")


def oldest_waiting_jobs(ledger: DataFrame, stage: str, n: int) -> DataFrame:
    """The ``n`` jobs longest in ``stage`` (smallest last seq first), ranked from 1."""
    top = jobs_in_stage(ledger, stage).orderBy("last_seq").limit(n)
    w = Window.orderBy("last_seq")
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "job_id", F.col("last_logged_at").alias("waiting_since")
    )


def find_missing(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Jobs awaiting export that have no staged document with exactly their key."""
    keys = staged.select("job_id").where(F.col("job_id").isNotNull()).distinct()
    return jobs_in_stage(ledger, "staged").select("job_id").join(keys, "job_id", "left_anti")


def purge_exported(ledger: DataFrame, staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the staging store into (kept documents, deleted documents).

    Documents of jobs whose current stage is ``exported`` are deleted, however many there are;
    documents with a NULL key or of any other job are kept.
    """
    awaiting = jobs_in_stage(ledger, "exported").select("job_id")
    return staged.join(awaiting, "job_id", "left_anti"), staged.join(awaiting, "job_id", "left_semi")


def backlog_counts(ledger: DataFrame, instant: str) -> DataFrame:
    """The four backlog gauges at ``instant`` as (metric, value), zeros included."""
    states = status_as_of(ledger, instant)
    agg = states.agg(*[F.count_if(F.col("status") == s).alias(g) for g, s in schemas.BACKLOG_GAUGES])
    pairs = ", ".join(f"'{g}', `{g}`" for g, _ in schemas.BACKLOG_GAUGES)
    return agg.selectExpr(f"stack({len(schemas.BACKLOG_GAUGES)}, {pairs}) as (metric, value)").select(
        "metric", F.col("value").cast("bigint")
    )


def with_previous_status(ledger: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Each ledger row with the status of the job's previous row (NULL for its first row)."""
    nb = with_neighbours(ledger, ["job_id"], ["seq"], F.floor(F.col("seq") / F.lit(block)), ["status"])
    return nb.withColumn("prev_status", F.when(F.col("has_prev"), F.col("prev_status")))


def backlog_history(ledger: DataFrame, first_hour: str, last_hour: str, block: int = SEQ_BLOCK) -> DataFrame:
    """The four backlogs at every hour boundary from ``first_hour`` to ``last_hour``.

    Each ledger row holds its status from its ``logged_at`` until any later row of the job (by ``seq``) is
    logged; rows need not be logged in the order of ``seq``. Those intervals become +1/-1 changes at hour boundaries; a running sum over the (calendar-sized)
    hour grid gives the counts, so the cost is linear in the ledger, not jobs times hours.
    """
    spark = ledger.sparkSession
    start, end = ntz(first_hour), ntz(last_hour)
    block_of = F.floor(F.col("seq") / F.lit(block))
    rows = with_later_min(ledger, ["job_id"], "seq", block_of, "logged_at", "until").where(F.col("status").isin([s for _, s in schemas.BACKLOG_GAUGES]))
    s = F.greatest(hour_ceiling(F.col("logged_at")), start)
    e = hour_ceiling(F.col("until"))
    live = rows.withColumn("s", s).withColumn("e", e).where(
        (F.col("s") <= end) & (F.col("e").isNull() | (F.col("e") > F.col("s")))
    )
    changes = live.select(
        "status",
        F.explode(
            F.array(
                F.struct(F.col("s").alias("at"), F.lit(1).alias("d")),
                F.struct(F.when(F.col("e") <= end, F.col("e")).alias("at"), F.lit(-1).alias("d")),
            )
        ).alias("c"),
    ).where(F.col("c.at").isNotNull())
    deltas = changes.groupBy(F.col("c.at").alias("as_of")).agg(
        *[F.sum(F.when(F.col("status") == st, F.col("c.d")).otherwise(0)).alias(g) for g, st in schemas.BACKLOG_GAUGES]
    )
    n_hours = (_dt.datetime.fromisoformat(last_hour) - _dt.datetime.fromisoformat(first_hour)) // _dt.timedelta(hours=1)
    grid = spark.range(0, int(n_hours) + 1).select(F.timestamp_add("HOUR", F.col("id"), start).alias("as_of"))
    w = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(deltas, "as_of", "left")
    return j.select(
        "as_of", *[F.sum(F.coalesce(F.col(g), F.lit(0))).over(w).cast("bigint").alias(g) for g, _ in schemas.BACKLOG_GAUGES]
    )


def end_to_end_latency(ledger: DataFrame) -> DataFrame:
    """Per request day: jobs, how many reached export and purge, and request-to-export seconds."""
    def first(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("job_id").agg(F.min(F.struct("seq", "logged_at")).alias(name))

    req = first(ledger.where(F.col("status") == "requested"), "r")
    exp = first(
        ledger.where(F.col("status") == "exported").join(req, "job_id").where(F.col("seq") > F.col("r.seq")).select(
            "job_id", "seq", "logged_at"
        ),
        "x",
    )
    pur = first(
        ledger.where(F.col("status") == "purged").join(exp, "job_id").where(F.col("seq") > F.col("x.seq")).select(
            "job_id", "seq", "logged_at"
        ),
        "p",
    )
    jobs = req.join(exp, "job_id", "left").join(pur, "job_id", "left")
    secs = seconds_between(F.col("x.logged_at"), F.col("r.logged_at"))
    return jobs.groupBy(F.to_date("r.logged_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count("x").alias("exported"),
        F.count("p").alias("purged"),
        exact_mean(secs).alias("avg_export_seconds"),
        F.max(secs).alias("max_export_seconds"),
    )


def ledger_transition_check(ledger: DataFrame, block: int = SEQ_BLOCK) -> DataFrame:
    """Ledger rows whose status does not follow from the job's previous status."""
    rows = with_previous_status(ledger, block)
    prev, to = F.col("prev_status"), F.col("status")
    ok = F.when(prev.isNull(), to.isin(ALLOWED_MOVES[None]))
    for frm, tos in ALLOWED_MOVES.items():
        if frm is not None:
            ok = ok.when(prev == frm, to.isin(tos))
    return rows.where(~F.coalesce(ok, F.lit(False))).select(
        "job_id", "seq", prev.alias("from_status"), to.alias("to_status")
    )


def export_batches(ledger: DataFrame, staged: DataFrame, batch_size: int = 100) -> DataFrame:
    """Every job awaiting export, oldest first, assigned to batches of ``batch_size`` keys.

    ``staged_rows`` counts its staged documents; the outcome is ``exported`` when there is at
    least one, else ``export_failed``.
    """
    waiting = jobs_in_stage(ledger, "staged").select("job_id", "last_seq")
    ordered = with_position(waiting, [F.col("last_seq")], "pos")
    docs = staged.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.count(F.lit(1)).alias("staged_rows"))
    out = ordered.join(docs, "job_id", "left").withColumn(
        "staged_rows", F.coalesce(F.col("staged_rows"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "job_id",
        F.ceil(F.col("pos") / F.lit(batch_size)).cast("bigint").alias("batch_no"),
        "staged_rows",
        F.when(F.col("staged_rows") > 0, "exported").otherwise("export_failed").alias("outcome"),
    )


def route_outcomes(attempted: DataFrame, missing: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """(job_id, status): failed = missing or rejected keys; every other attempted key succeeded."""
    failed = missing.select("job_id")
    if rejected is not None:
        failed = failed.unionByName(rejected.select("job_id"))
    failed = failed.distinct().withColumn("__f", F.lit(True))
    keys = attempted.select("job_id").distinct()
    return keys.join(failed, "job_id", "left").select(
        "job_id", F.when(F.col("__f"), "export_failed").otherwise("exported").alias("status")
    )


def open_failures(ledger: DataFrame, staged: DataFrame) -> DataFrame:
    """Jobs whose last stage is a failed export, and where they go on.

    A job with documents under exactly its key can be exported again (``staged``); without any there is nothing
    to export and it must be collected anew (``requested``).
    """
    jobs = ledger.groupBy("job_id").agg(
        F.max(F.struct("seq", "status", "logged_at")).alias("last"), F.count_if(F.col("status") == "export_failed").alias("failures")
    ).where("last.status = 'export_failed'")
    docs = staged.groupBy("job_id").agg(F.count(F.lit(1)).alias("n"))
    rows = F.coalesce("n", F.lit(0).cast("bigint"))
    return jobs.join(docs, "job_id", "left").select(
        "job_id", F.col("last.logged_at").alias("failed_at"), "failures", rows.alias("staged_rows"),
        F.when(rows > 0, "staged").otherwise("requested").alias("next_status"),
    )


def ledger_rows(outcomes: DataFrame, logged_at: str, first_seq: Column | int) -> DataFrame:
    """New ledger rows for (job_id, status) outcomes, numbered after ``first_seq``."""
    ordered = with_position(outcomes, [F.col("job_id"), F.col("status")], "__pos")
    return ordered.select(
        (F.lit(first_seq) + F.col("__pos")).cast("bigint").alias("seq") if isinstance(first_seq, int)
        else (first_seq + F.col("__pos")).cast("bigint").alias("seq"),
        "job_id", "status", ntz(logged_at).alias("logged_at"),
    )


def stage_throughput_hourly(ledger: DataFrame) -> DataFrame:
    """Per UTC hour and stage: ledger rows entering the stage and distinct jobs among them."""
    return ledger.groupBy(hour_start(F.col("logged_at")).alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("job_id").alias("jobs")
    )
