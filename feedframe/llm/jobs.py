"""Jobs over the tables of a text corpus: each reads ``<table>.parquet`` under a folder.

The folder has ``documents(doc_id, text, lang, source)``, ``pages(page_id, url, html)``,
``benchmark(item_id, text)`` and ``labels(doc_id, quality, toxic)``. Tokenizer files lie in
the folder that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.collocations import collocations
from feedframe.llm.decontamination import contamination
from feedframe.llm.importance import importance_ranks
from feedframe.llm.line_dedup import without_repeated_lines
from feedframe.llm.main_text import extracted_pages
from feedframe.llm.ngram_join import Similarity, jaccard_classes
from feedframe.llm.pieces_model import encoded_documents
from feedframe.llm.quality_model import quality_scores
from feedframe.llm.quality_rules import quality_verdicts
from feedframe.llm.simhash import simhash_classes
from feedframe.llm.token_store import read_tokens, write_tokens
from feedframe.llm.toxicity import toxicity_scores
from feedframe.llm.warc import read_archives, write_archives
from feedframe.session import run_dir
from feedframe.sources.tables import read_table

#: Ends each document in the stored token ids.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, with a digest of the items' ids."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of 0.85 on four-word n-grams."""
    return jaccard_classes(read_table(spark, tables_dir, "documents"), Similarity(4, 85))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encoded_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids and describe each document from the written files."""
    path = run_dir(spark, "token_ids")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)
    return read_tokens(spark.read.parquet(path))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extracted_pages(read_table(spark, tables_dir, "pages"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents without lines that earlier documents have."""
    return without_repeated_lines(read_table(spark, tables_dir, "documents"))


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_verdicts(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, tables_dir, "documents"))


def simhash_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents whose SimHash fingerprints differ in at most three bits."""
    return simhash_classes(read_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words are spread as in the benchmark texts."""
    return importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
