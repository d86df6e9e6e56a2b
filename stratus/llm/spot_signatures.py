"""Document fingerprints from spot signatures, and how alike two of them are.

A signature is a common word with the content words that follow it. Such chains stay when text
around them changes, and lists of links or numbers have few. Texts are compared by the Jaccard
likeness of their signature sets. Sets are parted by length, and sets from parts that lie too far
apart to reach the least likeness are not compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.text_hashes import distinct, mixed, text_chunks, word_hashes
from stratus.sources.tables import read_table

# Common words of English, German, French and Spanish.
ANCHORS = """
a an and are as at be by for from in is it of on or that the this to was were with
als auch auf das dem den der des die ein eine er es für ist mit nicht sich sie und von zu
au aux ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al con del el ella en es esta las lo los no para por se su una y
""".split()
CHAIN = 2  # content words after each anchor
REACH = 8  # words without a common one, after which every word starts a chain
LEAST = 0.02  # smaller likenesses count as none
BUCKET_BYTES = 1 << 25

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ANCHOR_HASHES = np.sort(word_hashes(*next(text_chunks(pa.array([" ".join(sorted(set(ANCHORS)))])))[1:])[0])


def _spots(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of texts whose word hashes lie end to end, and where each text's begin."""
    count, at = len(words), np.arange(len(words))
    begin = np.repeat(first[:-1], np.diff(first))
    end = np.repeat(first[1:], np.diff(first))
    common = _ANCHOR_HASHES[np.minimum(np.searchsorted(_ANCHOR_HASHES, words), len(_ANCHOR_HASHES) - 1)] == words
    latest = np.maximum.accumulate(np.where(common, at, -1)) if count else at
    alone = (latest < begin) | (at - latest > REACH)
    spots = np.flatnonzero(common | alone)
    content = np.append(np.flatnonzero(~common), np.full(CHAIN, count))
    following = np.searchsorted(content, spots, "right")
    chain = words[spots]
    padded = np.append(words, np.uint64(0))
    for k in range(CHAIN):
        word = content[np.minimum(following + k, len(content) - 1)]
        chain = mixed(chain * _STEP + np.where(word < end[spots], padded[word], np.uint64(k + 1)))
    # The opening words also stand for themselves, so that texts of a few words share something.
    opening = np.flatnonzero(at - begin < REACH)
    places = np.concatenate([spots, opening])
    order = places.argsort(kind="stable")
    return np.concatenate([chain, words[opening]])[order], np.searchsorted(places[order], first)


def signature_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct signatures of each text, in 32 bits; texts without words have none."""
    for _, data, offsets in text_chunks(texts):
        signatures, first = _spots(*word_hashes(data, offsets))
        for a, b in zip(first[:-1], first[1:]):
            yield distinct((signatures[a:b] >> np.uint64(32)).astype(np.uint32))


def fingerprint(signatures: np.ndarray) -> str:
    """The signatures as text, eight hexadecimal digits each."""
    return signatures.astype(">u4").tobytes().hex()


def length_part(size: int) -> int:
    """Sets whose parts are neither equal nor neighbours differ in length by more than ``LEAST`` allows."""
    return math.floor(math.log(size) / -math.log(LEAST)) if size else -2


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard likeness of two signature sets; 1 for two empty ones, 0 below ``LEAST``."""
    if not len(a) and not len(b):
        return 1.0
    small, large = sorted((len(a), len(b)))
    if length_part(large) - length_part(small) > 1 or small < LEAST * large:
        return 0.0
    common = small + large - len(distinct(np.concatenate([a, b])))
    share = common / (small + large - common)
    return share if share >= LEAST else 0.0


def edited_text(text: str, other: str) -> str:
    """``text`` with its last third replaced by as much of the start of ``other``."""
    third = len(text) // 3
    return text[: len(text) - third] + other[:third]


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, str, str]]:
    """Each document's id and text with the text of the row after it; guests only serve as next texts."""
    before = None
    for batch in batches:
        for doc_id, text, guest in zip(*(batch.column(c) for c in ("doc_id", "text", "guest"))):
            row = (doc_id.as_py(), text.as_py() or "", guest.as_py())
            if before and not before[2]:
                yield before[0], before[1], row[1]
            before = row


def _compared(pairs: list[tuple[object, str, str]]) -> list[tuple]:
    texts = [text for _, text, _ in pairs]
    edited = [edited_text(text, other) for _, text, other in pairs]
    # The next text is mostly the next one of the list, whose signatures are at hand.
    follows = [i + 1 if i + 1 < len(pairs) and pairs[i + 1][1] is other else None for i, (_, _, other) in enumerate(pairs)]
    others = [pairs[i][2] for i, at in enumerate(follows) if at is None]
    sets = list(signature_sets(pa.array(texts + edited + others, pa.large_string())))
    rest, n = iter(sets[2 * len(texts) :]), len(texts)
    rows = []
    for i, (doc_id, text, _) in enumerate(pairs):
        after = next(rest) if follows[i] is None else sets[follows[i]]
        digest = hashlib.sha256(edited[i].encode()).hexdigest()
        prints = fingerprint(sets[i]), fingerprint(sets[n + i])
        rows.append((doc_id, len(text), digest, *prints, likeness(sets[i], sets[n + i]), likeness(sets[i], after)))
    return rows


def _in_order(docs: DataFrame) -> DataFrame:
    """The documents by descending doc_id in ranges of some 32 MB, each closed by the first row of the next.

    The driver holds one border and one row number a range. Only texts next to a border travel twice.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("place"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges = int(size // BUCKET_BYTES) + 1
    steps = [k / ranges for k in range(1, ranges)]
    borders = rows.agg(F.percentile_approx("place", steps, max(10000, 20 * ranges))).first()[0] if steps else []
    borders = np.unique(np.array(borders or [], np.int64))

    @F.pandas_udf("long")
    def bucket_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, place.to_numpy(np.int64), "right"))

    placed = rows.withColumn("bucket", bucket_of("place"))
    tops = sorted(map(tuple, placed.groupBy("bucket").agg(F.max("place")).collect()))
    guests = [(tops[i - 1][1], bucket) for i, (bucket, _) in enumerate(tops)]
    invited = F.broadcast(spark.createDataFrame(guests, "place long, invited long"))
    seats = F.array(F.struct("bucket", F.lit(False).alias("guest")), F.struct(F.col("invited").alias("bucket"), F.lit(True).alias("guest")))
    seated = placed.join(invited, "place", "left").withColumn("seat", F.explode(seats)).where("seat.bucket is not null")
    seated = seated.select("doc_id", "text", "place", "seat.bucket", "seat.guest").repartition(ranges, "bucket")
    return seated.sortWithinPartitions("bucket", "guest", F.desc("place"), "text").select("doc_id", "text", "guest")


def compare_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of edited ones, whose last third comes from the next document.

    The next document has the next smaller doc_id; after the smallest comes the largest. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the
    edited text and to the next document). Null texts are empty ones; texts without words have an empty
    fingerprint. Repeated rows follow each other; a null doc_id comes last.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(pairs: list[tuple[object, str, str]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_compared(pairs)), types)], names)

        pairs, held = [], 0
        for pair in _with_next(batches):
            pairs.append(pair)
            held += len(pair[1])
            if held > 1 << 21:
                yield flush(pairs)
                pairs, held = [], 0
        if pairs:
            yield flush(pairs)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    types[0] = pa.int32() if docs.schema["doc_id"].dataType.simpleString() == "int" else pa.int64()
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(docs).mapInArrow(work, schema)


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of the documents and of their edited texts."""
    return compare_edits(read_table(spark, root, "documents"))
