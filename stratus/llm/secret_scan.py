"""Secret scans: known credential shapes plus windows of high character entropy.

Three patterns find assigned values, access key ids and long hexadecimal runs. For secrets
without a known shape, candidate strings are slid through with a fixed window whose Shannon
entropy is kept up to date from character counts, one character in and one out per step.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

# Kind, pattern, group whose length counts, shortest length. Only ASCII letters fold case.
PATTERNS = (
    (
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        12,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 16),
)
KINDS = tuple(kind for kind, *_ in PATTERNS)
WINDOW = 20


class CharacterClass(NamedTuple):
    """Candidate strings of one alphabet, the entropy (bits a character) that makes them suspicious
    and the character kinds that a window must mix. If ``whole``, one such window gives away the
    whole string."""

    candidate: re.Pattern
    bits: float
    mixes: tuple[re.Pattern, ...]
    whole: bool = False


_LOWER, _UPPER, _DIGIT = re.compile("[a-z]"), re.compile("[A-Z]"), re.compile("[0-9]")
CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{20,}"), 3.0, (_DIGIT, re.compile("[A-Fa-f]"))),
    CharacterClass(re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"), 3.7, (_LOWER, _UPPER, _DIGIT)),
    # Keys in one case: digits on both sides of letters, which joined words with a number lack, and
    # a letter that hexadecimal has not.
    CharacterClass(re.compile(r"(?<![a-z0-9])[a-z0-9]{20,}"), 3.5, (re.compile("[0-9][a-z]+[0-9]"), re.compile("[g-z]")), True),
    CharacterClass(re.compile(r"(?<![A-Z0-9])[A-Z0-9]{20,}"), 3.4, (re.compile("[0-9][A-Z]+[0-9]"), re.compile("[G-Z]")), True),
)
# Strings that look random but are public: UUIDs, dated or placeholder names, links' paths.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*(?:example|placeholder|sample|xxxx).*|/?(?:[A-Za-z_-]+/)+[\w.-]*",
    re.IGNORECASE | re.DOTALL,
)
_BITS = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def entropy_spans(text: str, kind: CharacterClass) -> Iterator[tuple[int, int]]:
    """Maximal runs covered by suspicious windows inside the class's candidate strings."""
    for match in kind.candidate.finditer(text):
        word = match.group()
        if ALLOWED.fullmatch(word) or not all(m.search(word) for m in kind.mixes):
            continue
        counts: dict[str, int] = {}
        total, start, end = 0.0, -1, -1
        for i, char in enumerate(word):
            n = counts.get(char, 0)
            counts[char] = n + 1
            total += _BITS[n + 1] - _BITS[n]
            if i >= WINDOW:
                gone = word[i - WINDOW]
                n = counts[gone]
                counts[gone] = n - 1
                total += _BITS[n - 1] - _BITS[n]
            first = i - WINDOW + 1
            if first < 0 or math.log2(WINDOW) - total / WINDOW < kind.bits:
                continue
            if not all(m.search(word, first, i + 1) for m in kind.mixes):
                continue
            if kind.whole:
                start, end = 0, len(word)
                break
            if start >= 0 and first > end:
                yield match.start() + start, match.start() + end
                start = -1
            if start < 0:
                start = first
            end = i + 1
        if start >= 0:
            yield match.start() + start, match.start() + end


def scan_text(text: str | None) -> list[tuple[str, int, int]]:
    """All findings of one text as (kind, start, end) in code points, by start, then kind."""
    if not text:
        return []
    found = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        found += [
            (m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least
        ]
    random_spans = {span for kind in CLASSES for span in entropy_spans(text, kind)}
    found += [(start, len(PATTERNS), "entropy", end) for start, end in random_spans]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def find_secrets(texts: pd.Series) -> pd.Series:
    """Findings of each text; null and empty texts have none."""
    return texts.map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in scan_text(t)])


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: the spans (kind, start, end) found in each whole text.

    Rows are independent, so repeated rows get equal findings and nothing is shuffled. An older
    ``secrets`` column is replaced.
    """
    find = F.pandas_udf(find_secrets, "array<struct<kind:string,start:int,end:int>>")
    return docs.withColumn("secrets", find(F.col(f"`{text}`")))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every found span of ``text`` by ``mark``; overlapping spans become one mark.

    Null texts stay null, texts without findings stay as they are.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact_text(t, mark))

    return docs.withColumn(text, clean(F.col(f"`{text}`")))


def redact_text(text: str | None, mark: str) -> str | None:
    parts, at = [], 0
    for _, start, end in scan_text(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return text if not parts else "".join(parts) + text[at:]


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = with_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    known = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    return found.select(
        "doc_id",
        *[_count(kind) for kind in KINDS],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
