"""Prepare a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes what the one before it kept, as a table with the columns of
``documents``. Its result is written and read again, so that a lost executor costs at
most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.decontamination import contamination
from feedframe.llm.jobs import tokenizer_file
from feedframe.llm.line_dedup import without_repeated_lines
from feedframe.llm.ngram_join import jaccard_classes
from feedframe.llm.pieces_model import encoded_documents
from feedframe.llm.quality_rules import quality_verdicts
from feedframe.llm.storage import stored, without_ids
from feedframe.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep.

    Of rows with the same doc_id all stay if one is kept. Rows without a doc_id go, as no
    verdict can be told to be theirs.
    """
    kept = quality_verdicts(docs).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    return without_ids(docs.where("doc_id is not null"), kept.where("not kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has."""
    return without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near copies."""
    return without_ids(docs, jaccard_classes(docs).where("component_id <> doc_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    return without_ids(docs, contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document with its piece ids."""
    return encoded_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram join", drop_near_copies),
    ("decontamination", drop_benchmark_text),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the ``documents`` table under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
