"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before has left, written as Parquet, and returns
what the next one works on; the last returns the places of all pieces in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.best_fit_packing import RANKS_FILE, pack, tokenize_pieces
from stratus.llm.jaccard_join import drop_near_duplicates
from stratus.llm.quality_rules import with_quality
from stratus.llm.secret_scan import redact
from stratus.llm.source_mix import materialize, mix
from stratus.session import fresh_work_dir
from stratus.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return with_quality(docs).where("quality.kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingles agree to 80 % or more."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    clean = redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return materialize(mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place all documents' tokens in sequences of 1024."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(tokenize_pieces(docs, ranks, with_ids=False))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("secrets", hide_secrets),
    ("source mix", weigh_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = f"{fresh_work_dir(spark, 'corpus')}/{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
