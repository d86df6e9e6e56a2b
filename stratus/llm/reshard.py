"""Resharding by minimum-cost flow: equal shards with the fewest bytes moved.

Old shards are cut into blocks by a hash of their rows. A flow from the old shards' sizes to
the new capacities says how many bytes must leave each old shard; whole blocks carry it out. Only
shards that gain or lose blocks need new files.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import fresh_work_dir
from stratus.sources.tables import table_path

SHARDS = 24
BLOCKS = 12_288
ROW_BYTES = 8


def solve_flow(old_sizes: Sequence[int], capacities: Sequence[int]) -> np.ndarray:
    """Bytes from each old shard (row) to each new one (column) that move as little as possible.

    A byte costs nothing in its old shard's home and one anywhere else. Under such costs a flow
    is cheapest when homes keep all they can hold, so the largest old shards get the largest
    new ones as homes and the surplus fills the gaps in order.
    """
    left, room = np.array(old_sizes, np.int64), np.array(capacities, np.int64)
    flow = np.zeros((len(left), len(room)), np.int64)
    for i, j in zip(np.argsort(-left, kind="stable"), np.argsort(-room, kind="stable")):
        flow[i, j] = min(left[i], room[j])
    left, room = left - flow.sum(1), room - flow.sum(0)
    i = j = 0
    while i < len(left) and j < len(room):
        moved = min(left[i], room[j])
        flow[i, j] += moved
        left[i] -= moved
        room[j] -= moved
        i, j = (i + 1, j) if left[i] == 0 else (i, j + 1)
    return flow


def plan_moves(blocks: Sequence[tuple[int, int, int]], shards: int = SHARDS) -> dict[tuple[int, int], int]:
    """New shard of each block (old shard, block, bytes).

    Each home keeps blocks, largest first, as far as its share of the flow goes; all others go,
    largest first, to the shard with the most room left.
    """
    sizes: dict[int, int] = defaultdict(int)
    for old, _, size in blocks:
        sizes[old] += size
    olds, total = sorted(sizes), sum(sizes.values())
    row = {old: i for i, old in enumerate(olds)}
    capacities = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = solve_flow([sizes[old] for old in olds], capacities)
    homes = {olds[i]: int(j) for i, j in zip(np.argsort(-flow.sum(1), kind="stable"), np.argsort(-np.array(capacities), kind="stable"))}
    stays = {old: int(flow[row[old], home]) for old, home in homes.items()}
    room, target, moving = list(capacities), {}, []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        if old in homes and size <= stays[old]:
            stays[old] -= size
            room[homes[old]] -= size
            target[old, block] = homes[old]
        else:
            moving.append((old, block, size))
    most = [(-free, j) for j, free in enumerate(room)]
    heapq.heapify(most)
    for old, block, size in moving:
        free, j = most[0]
        target[old, block] = j
        heapq.heapreplace(most, (free + size, j))
    return target


def reshard(docs: DataFrame, old_shard: str, path: str, shards: int = SHARDS, file_bytes: int = 128 << 20) -> DataFrame:
    """Write ``docs`` to ``path`` as ``shards`` folders of nearly equal bytes and read them back.

    ``old_shard`` names the column with a row's present shard. A row weighs its text's UTF-8
    bytes (null: none) plus 8. The result has the other columns, ``shard`` and ``slot``, gapless
    from 0 in each shard; older columns of these names are replaced. Repeated rows are kept. A row
    is never split, so a text larger than a shard makes its shard larger. Only the sizes of blocks,
    whose number is bounded unless there are more old shards, reach the driver.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    old = F.col(old_shard).cast("string")
    olds = {r[0]: i for i, r in enumerate(docs.select(old).distinct().sort(old).collect())}
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, BLOCKS // max(1, len(olds))))).cast("int")
    sizes = docs.groupBy(old.alias("old"), block.alias("block")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    found = sorted((olds[r["old"]], r["block"], r["bytes"], r["n"]) for r in sizes.collect())
    target = plan_moves([b[:3] for b in found], shards)

    # Each shard is written as files of about ``file_bytes``, numbered on from file to file.
    files = 1 + sum(b[2] for b in found) // shards // file_bytes
    # Blocks are dealt to a shard's files in turn, also where old shards are single blocks.
    rows: dict[tuple[int, int], int] = defaultdict(int)
    file_of, dealt = {}, [0] * shards
    for i, number, _, n in found:
        shard = target[i, number]
        file_of[i, number] = dealt[shard] % files
        dealt[shard] += 1
        rows[shard, file_of[i, number]] += n
    base, used = {}, [0] * shards
    for shard, file in sorted(rows):
        base[shard, file] = used[shard]
        used[shard] += rows[shard, file]
    names = list(olds)
    plan = [(names[i], b, target[i, b], file_of[i, b], base[target[i, b], file_of[i, b]]) for i, b, *_ in found]
    moves = spark.createDataFrame(plan, "old string, block int, shard int, file int, base long")

    kept = [c for c in docs.columns if c not in (old_shard, "shard", "slot")]
    rows_of = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), old.alias("old"), block.alias("block"))
    same = F.col("r.old").eqNullSafe(F.col("m.old")) & (F.col("r.block") == F.col("m.block"))
    placed = rows_of.alias("r").join(F.broadcast(moves.alias("m")), same).select("row", "shard", "file", "base", "m.block")
    order = Window.partitionBy("shard", "file").orderBy("block")
    slot = (F.col("base") + F.row_number().over(order) - 1).alias("slot")
    placed.select("row.*", "shard", slot).write.partitionBy("shard").parquet(path)
    schema = docs.select(*kept).schema.add("slot", "long").add("shard", "integer")
    return spark.read.schema(schema).parquet(path)


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """Spread the documents' files over 24 equal shards and report where every document went."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", F.col("_metadata.file_path").alias("file"))
    written = reshard(docs, "file", fresh_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
