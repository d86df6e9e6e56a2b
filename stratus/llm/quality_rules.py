"""Quality rules: a table of thresholds compiled into one Spark projection.

Texts are measured with built-in functions only, so the work stays in the JVM and needs no
shuffle. A word is a run of characters other than space and the controls tab to carriage return.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

SPACE = r"\x20\x09-\x0D"
SYMBOL = "[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
_FUNCTION_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "au aux avec ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une "
    "als auch auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu "
    "como con del el ella las lo los más no para pero por se su una y"
).split()
# As written inside and at the start of a sentence; shouted text does not count.
STOP_WORDS = (*_FUNCTION_WORDS, *(word.capitalize() for word in _FUNCTION_WORDS))

_PLACE_BITS = 30  # enough for every word of the longest string


class Rule(NamedTuple):
    """Keep texts whose ``measure`` lies in [``low``, ``high``]; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("mean_word_chars", 2.5, 12.0),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.06, None),
    Rule("duplicate_line_ratio", None, 0.5),
)


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """All thresholds as one boolean expression over the ``m`` measures."""
    passed = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (F.col(f"m.{rule.measure}") >= rule.low)
        if rule.high is not None:
            passed = passed & (F.col(f"m.{rule.measure}") <= rule.high)
    return passed


def _window_key(word: Column, i: Column) -> Column:
    """A short hash of the 3 words from ``i`` on, above the window's position."""
    window = F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))
    return F.shiftleft(window, _PLACE_BITS).bitwiseOR(i)


def _same_hash(key: Column, other: Column) -> Column:
    return F.shiftrightunsigned(key.bitwiseXOR(other), _PLACE_BITS) == 0


def _window_text(key: Column) -> Column:
    at = key.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")
    return F.struct(F.array_join(F.slice("words", at + 1, 3), " ").alias("text"), at.alias("at"))


def with_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add a struct column ``quality``: the measures of each text, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails the base rule (at least 50 words, at most half of
    them inside 3-word windows that the text repeats). Repeated rows are judged alike; other columns pass through, an older ``quality`` is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"]).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("body")
    words = F.array_remove(F.split("body", f"[{SPACE}]+"), "").alias("words")
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(f"[^{SPACE}]")).alias("lines")
    step = docs.select(row, body).select("row", "body", words, lines).select(
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: w.isin(*STOP_WORDS))).alias("n_stop_words"),
        F.sort_array(F.transform(F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))), _window_key)).alias("keys"),
    )
    # Windows whose short hash has an equal neighbour are few; only they are compared as text.
    alike = F.filter("keys", lambda k, i: _same_hash(k, F.get("keys", i + 1)) | _same_hash(k, F.get("keys", i - 1)))
    step = step.withColumn("alike", F.sort_array(F.transform(alike, _window_text)))
    repeated = F.filter(
        "alike", lambda w, i: (w["text"] == F.get("alike", i + 1)["text"]) | (w["text"] == F.get("alike", i - 1)["text"])
    )
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    step = step.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
    per_word = F.greatest("n_words", F.lit(1))
    measures = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("word_chars") / per_word).alias("mean_word_chars"),
        (F.col("n_symbols") / per_word).alias("symbols_per_word"),
        (F.col("n_stop_words") / per_word).alias("stop_word_ratio"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_ratio"),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    )
    kept = ~F.col("m.base_failed") & _verdict(rules)
    quality = F.struct("m.*", kept.alias("kept"))
    # Through a generator, filters on the verdict stay above it and nothing is measured twice.
    return step.select("row", measures.alias("m")).select("row", F.explode(F.array(quality)).alias("quality")).select("row.*", "quality")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = with_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality.{c}" for c in columns])
