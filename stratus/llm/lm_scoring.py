"""Language-model scores of whole texts, from word frequencies and from causal self-attention.

Subword ids fall into classes. A small attention model predicts the class of the next id from a
window of earlier ones; within its class an id has its share of what follows the last id in
the training corpus. Overlapping windows score every id once. Counts come from every training
document, and every task trains the attention weights on all windows of its own documents before
they are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import attention
from stratus.llm.best_fit_packing import RANKS_FILE, encode_text, load_encoding
from stratus.llm.text_hashes import text_chunks, word_hashes
from stratus.session import checkpoint_root
from stratus.sources.tables import read_table

CLASSES, WINDOW = attention.CLASSES, attention.WINDOW
OWN_CLASS = 96  # most frequent ids, each with a class of its own
FREQUENT = 1024  # ids whose successors are counted in a corpus of up to FREQUENT_FROM ids
FREQUENT_FROM = 1 << 26
MOST_FREQUENT = 1 << 12  # in any corpus, as tasks hold the table of pairs
FIRST_TEXTS = 600  # different texts that all tasks' training starts from
TASK_IDS = 1 << 21  # ids that a training task has at least, if there are as many
BATCH = 64
SCORED = 32  # windows scored together; their logits stay in the processor's cache
COMMON_WORDS = 1 << 20  # whose counts every task holds, in some 16 MB
GATHERED_WORDS = 1 << 22
END_WORD = np.uint64(0x9E3779B97F4A7C15)


def encode(ranks_path: str, text: str | None) -> np.ndarray:
    """Ids of a text between two end marks; marks written in the text are ordinary text."""
    end = load_encoding(ranks_path).max_token_value
    return np.concatenate([[end], encode_text(ranks_path, text or "", marks=False), [end]]).astype(np.int64)


def frequent_ids(total: float, size: int) -> int:
    """How many of ``size`` ids have their successors counted in a corpus of ``total`` ids.

    The table of pairs grows with the square root of the corpus, up to some 64 MB.
    """
    return min(size, MOST_FREQUENT, int(FREQUENT * max(1.0, total / FREQUENT_FROM) ** 0.25))


class SubwordModel:
    """Kinds of ids (a frequent id, or all rare ones), their classes and the learned probabilities."""

    def __init__(self, counts: np.ndarray):
        self.counts, self.frequent = counts, frequent_ids(counts.sum(), len(counts))
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        self.kinds = np.minimum(rank, self.frequent)
        # Kinds of similar frequency share a class.
        kind = np.arange(self.frequent + 1)
        band = np.log(np.maximum(kind, OWN_CLASS) / OWN_CLASS) / np.log(self.frequent / OWN_CLASS) * (CLASSES - OWN_CLASS - 1)
        self.classes = np.where(kind < OWN_CLASS, kind, OWN_CLASS + band.astype(np.int64))
        self.classes[self.frequent] = CLASSES - 1
        self.weights = attention.first_weights()

    def use_pairs(self, pairs: np.ndarray) -> None:
        """Set the frequencies of ids and of kinds after kinds; none has probability 0."""
        pairs = pairs.reshape(self.frequent + 1, -1)
        smooth = self.counts + 0.5
        share = np.bincount(self.kinds, smooth, self.frequent + 1)
        rare = self.kinds == self.frequent
        self.rare = np.log10(np.where(rare, smooth / share[self.frequent], 1)).astype(np.float32)
        totals = np.bincount(self.classes, share, CLASSES)
        after = np.zeros((self.frequent + 1, CLASSES))
        np.add.at(after.T, self.classes, pairs.T)
        within = (pairs + 5 * share / totals[self.classes]) / (after[:, self.classes] + 5)
        self.within = np.log10(within).astype(np.float32)
        self.base = np.log2((after + 20 * totals / totals.sum()) / (after.sum(1, keepdims=True) + 20)).astype(np.float32)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each id sequence after its first id."""
        totals = np.zeros(len(texts))
        seen, following, owner, first = [], [], [], []
        for i, ids in enumerate(texts):
            kinds = self.kinds[ids]
            totals[i] = self.rare[ids[1:]].sum(dtype=float) + self.within[kinds[:-1], kinds[1:]].sum(dtype=float)
            x, start = attention.windows_of(kinds[:-1])
            y, _ = attention.windows_of(self.classes[kinds[1:]])
            j, window = np.arange(WINDOW), np.arange(len(x))[:, None]
            seen.append(x)
            following.append(np.where((j >= start[:, None]) & (window * attention.STRIDE + j < len(ids) - 1), y, -1))
            owner.append(np.full(len(x), i))
            first.append(start)
        seen, following, owner, first = map(np.concatenate, (seen, following, owner, first))
        weights = attention.unpack(self.weights)
        tables = attention.placed(weights)
        for start in (0, WINDOW - attention.STRIDE):
            chosen = np.flatnonzero(first == start)
            for k in range(0, len(chosen), SCORED):
                part = chosen[k : k + SCORED]
                wanted, base = following[part, start:], self.base.take(seen[part, start:], 0)
                logs = attention.log_chances(weights, base, self.classes.take(seen[part]), np.maximum(wanted, 0), start, tables)
                logs = np.where(wanted >= 0, logs, 0).sum(1, dtype=float) / np.log(10)
                totals += np.bincount(owner[part], logs, len(texts))
        return totals


class Lesson:
    """Counts pairs of kinds and trains on every window of the id sequences as they come."""

    def __init__(self, model: SubwordModel, rate: float):
        self.model = model
        self.pairs = np.zeros((model.frequent + 1) ** 2)
        self.trainer = attention.Trainer(model.weights, rate)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.pairs_seen: list[np.ndarray] = []
        self.windows = self.buffered = 0

    def take(self, ids: np.ndarray) -> None:
        kinds = self.model.kinds[ids]
        self.pairs_seen.append(kinds[:-1] * (self.model.frequent + 1) + kinds[1:])
        self.buffered += len(ids)
        if self.buffered > 1 << 20:
            self._count()
        # The last window is padded; nothing is learned from what follows there.
        n = len(ids) - 1
        count = -(-n // WINDOW)
        seen, following = np.zeros(count * WINDOW, np.int64), np.full(count * WINDOW, -1)
        seen[:n], following[:n] = kinds[:-1], self.model.classes[kinds[1:]]
        self.waiting.append((seen.reshape(-1, WINDOW), following.reshape(-1, WINDOW)))
        self.windows += count
        if self.windows >= BATCH:
            self._train(BATCH)

    def finish(self) -> None:
        """Count and train on what still waits."""
        self._count()
        self._train(1)

    def _count(self) -> None:
        """Count the pairs that are waiting; they are counted together as the table is large."""
        if self.pairs_seen:
            self.pairs += np.bincount(np.concatenate(self.pairs_seen), minlength=len(self.pairs))
        self.pairs_seen, self.buffered = [], 0

    def _train(self, least: int) -> None:
        """Take steps until fewer than ``least`` windows wait."""
        if not self.waiting:
            return
        seen, following = map(np.concatenate, zip(*self.waiting))
        at = 0
        while len(seen) - at >= least:
            self.trainer.step(self.model.base, seen[at : at + BATCH], self.model.classes, following[at : at + BATCH])
            at += BATCH
        self.waiting = [(seen[at:], following[at:])] if at < len(seen) else []
        self.windows = max(0, len(seen) - at)


def _sums(learned: np.ndarray) -> pa.RecordBatch:
    slots = np.flatnonzero(learned)
    return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(learned[slots].astype(float))], ["slot", "value"])


def _add_slots(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the arrays that the tasks gave as slots and values."""
    found, total = parts.groupBy("slot").agg(F.sum("value")).toPandas(), np.zeros(size)
    total[found["slot"]] = found.iloc[:, 1]
    return total


def _sequences(column: pa.Array | pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer() if isinstance(x, pa.Scalar) else x, np.uint32) for x in column]


def train(texts: DataFrame, size: int) -> SubwordModel:
    """Learn from all rows of ``texts``: text_id and ids below ``size``, packed as 32-bit numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            following = [ids[1:] for ids in _sequences(batch.column(0))]
            counts += np.bincount(np.concatenate([np.zeros(0, np.uint32), *following]), minlength=size)
        yield _sums(counts)

    model = SubwordModel(_add_slots(texts.select("ids").mapInArrow(count, "slot long, value double"), size))
    chosen = [r[0] for r in texts.select("text_id").distinct().orderBy("text_id").limit(FIRST_TEXTS).collect()]
    start = texts.where(F.col("text_id").isin(chosen)).groupBy("text_id").agg(F.first("ids").alias("ids"))
    first = _sequences(start.toPandas().sort_values("text_id")["ids"])
    pairs = np.zeros((model.frequent + 1) ** 2)
    for ids in first:
        kinds = model.kinds[ids]
        np.add.at(pairs, kinds[:-1] * (model.frequent + 1) + kinds[1:], 1)
    model.use_pairs(pairs)
    lesson = Lesson(model, 0.01)
    for ids in first:
        lesson.take(ids)
    lesson.finish()
    model.weights = lesson.trainer.weights
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lesson = Lesson(shared.value, 0.001)
        for batch in batches:
            for ids in _sequences(batch.column(0)):
                lesson.take(ids)
        lesson.finish()
        steps = lesson.trainer.steps
        yield _sums(np.concatenate([lesson.pairs, steps * lesson.trainer.weights.astype(float), [steps]]))

    # Small partitions are taught together, so that a task's weights have something to learn from.
    taught = texts.select("ids").coalesce(1 + int(model.counts.sum()) // TASK_IDS)
    n_pairs = (model.frequent + 1) ** 2
    learned = _add_slots(taught.mapInArrow(teach, "slot long, value double"), n_pairs + attention.N_WEIGHTS + 1)
    pairs, weights, steps = np.split(learned, np.cumsum([n_pairs, attention.N_WEIGHTS]))
    model.use_pairs(pairs)
    if steps[0]:
        model.weights = (weights / steps[0]).astype(np.float32)
    return model


def _texts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Ids, word hashes and where each text's words begin, for runs of texts; each text closes with an end."""
    for batch in batches:
        for row, data, offsets in text_chunks(batch.column("text")):
            words, first = word_hashes(data, offsets)
            closed = np.insert(words, first[1:], END_WORD).view(np.int64)
            yield batch.column("text_id").slice(row, len(offsets) - 1), closed, first + np.arange(len(first))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in ``texts``, as (word, n); words are 64-bit hashes.

    Tasks add up long stretches of text before they hand over counts, so that a frequent word is a few rows.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            words, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

        held, size = [], 0
        for _, words, _ in _texts_of(batches):
            held.append(words)
            size += len(words)
            if size > GATHERED_WORDS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return texts.mapInArrow(add, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_scores(texts: DataFrame) -> DataFrame:
    """Unigram scores by text_id: n_tokens, n_known, train_tokens and base_score.

    ``texts`` has text_id, text and training. Counts cover all training texts. Every task knows the counts
    of the ``COMMON_WORDS`` most frequent words; texts are joined with the others' counts.
    """
    counts = count_words(texts.where("training")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    spread = float(np.log10(total["tokens"] + 0.5 * (total["distinct"] + 1)))
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow().sort_by("word")
    known = texts.sparkSession.sparkContext.broadcast((common["word"].to_numpy(), np.log10(common["n"].to_numpy() + 0.5)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, logs = known.value
        for ids, words, first in _texts_of(batches):
            # Each word is looked up once for a run of texts.
            distinct, place = np.unique(words, return_inverse=True)
            at = np.minimum(np.searchsorted(listed, distinct), max(len(listed) - 1, 0))
            hit = listed[at] == distinct if len(listed) else np.zeros(len(distinct), bool)
            found = np.zeros(len(distinct))
            found[hit] = logs[at[hit]]
            hit, found = hit[place], found[place]
            hits = np.concatenate([[0], np.cumsum(hit)])[first]
            rare = pa.ListArray.from_arrays(pa.array(first - hits, pa.int32()), pa.array(words[~hit]))
            columns = [ids, pa.array(np.diff(first)), pa.array(np.diff(hits)), pa.array(np.add.reduceat(found, first[:-1])), rare]
            yield pa.RecordBatch.from_arrays(columns, ["text_id", "n_tokens", "n_common", "logs", "rare"])

    schema = "text_id long, n_tokens long, n_common long, logs double, rare array<long>"
    scored = texts.select("text_id", "text").mapInArrow(look_up, schema).dropDuplicates(["text_id"]).checkpoint()
    rare = scored.select("text_id", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("text_id").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"), F.count("n").alias("n_rare")
    )
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * spread
    return scored.join(rare, "text_id", "left").select(
        "text_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total["tokens"]).cast("long").alias("train_tokens"), logs.alias("base_score"),
    )


def score_texts(docs: DataFrame, training: Column, ranks_path: str) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) after learning from the ``training`` rows.

    Returns doc_id, training, n_tokens, n_known, train_tokens, base_score and score, log10
    probabilities of the whole text and its end. Null texts are empty; equal texts have equal
    scores, and repeated rows come back as often.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), training.alias("training"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))

    def pack_ids(column: pd.Series) -> pd.Series:
        return column.map(lambda text: encode(ranks_path, text).astype(np.uint32).tobytes())

    # Subwords are found once; counting, training and scoring read them again.
    ids = F.pandas_udf(pack_ids, "binary")("text").alias("ids")
    encoded = texts.select("doc_id", "training", "text_id", ids).checkpoint()
    size = load_encoding(ranks_path).max_token_value + 1
    model = docs.sparkSession.sparkContext.broadcast(train(encoded.where("training"), size))

    def score(column: pd.Series) -> pd.Series:
        scores = [model.value.score(_sequences(column.iloc[k : k + 64])) for k in range(0, len(column), 64)]
        return pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    scored = encoded.select("doc_id", "training", "text_id", F.pandas_udf(score, "double")("ids").alias("score"))
    return scored.join(word_scores(texts), "text_id").drop("text_id")


def language_scores(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Scores of every document; a fifth of them, by hash of doc_id, is kept out of training."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    scored = score_texts(read_table(spark, root, "documents"), ~held_out, ranks_path)
    columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), *columns)
