"""Store token ids in order, byte plane by byte plane, and read them back.

Ids are written in chunks of whole documents. A chunk's ids are cut into blocks of fixed
size, each block is transposed into its four byte planes, and every plane is compressed
with zstandard: the upper planes are nearly constant and take almost no space. Each
chunk also stores its index: the documents' ids and lengths and its place in the file.

Chunks are rows of Parquet files, so that Spark's committer takes care of lost tasks
and the files can lie in any store that Spark writes to.
"""

from __future__ import annotations

import functools
import re
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from feedframe.llm.word_cache import WordCache
from feedframe.llm.words import pieces

BLOCK_IDS = 1 << 16
#: An ASCII word and the marks behind it, which the tokenizer always parts.
WORD_AND_MARKS = re.compile(rb"([a-z]+)([^a-z0-9'\x80-\xff]+)")


@functools.cache
def word_ids(path: str) -> WordCache:
    """Ids, as little-endian 32-bit numbers, of words without white space.

    For tokenizers that ignore case and drop white space, so that words don't depend on
    their neighbours.
    """
    tokenizer = Tokenizer.from_file(path)

    def encode(word: bytes) -> bytes:
        if parts := WORD_AND_MARKS.fullmatch(word):
            return cache[parts[1]] + cache[parts[2]]
        return np.array(tokenizer.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    cache = WordCache(encode)
    return cache


def _words(text: bytes) -> list[bytes]:
    """Words in lower case, but for those that may hold a special token such as ``<|end|>``: these depend on case."""
    if b"<|" not in text:
        return text.lower().split()
    return [w if b"<|" in w else w.lower() for w in text.split()]


def planes(ids: np.ndarray) -> list[bytes]:
    """The compressed byte planes of each block, in order."""
    pack = zstandard.ZstdCompressor(level=1).compress
    return [pack(plane.tobytes()) for i in range(0, len(ids), BLOCK_IDS)
            for plane in ids[i:i + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(packed: list[bytes]) -> np.ndarray:
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(unpack(p), np.uint8) for p in packed[i:i + 4]], 1) for i in range(0, len(packed), 4)]
    return np.concatenate([np.ascontiguousarray(b).view("<u4").ravel() for b in blocks] or [np.zeros(0, "<u4")])


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the ids of each row of ``documents(doc_id, text)``, each followed by ``end_id``.

    Rows are in ascending doc_id order, nulls first. Null and empty texts have the end id
    only. The tokenizer file has to ignore case and white space.
    """
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches):
        ids_of, part, start = word_ids(tokenizer_path), TaskContext.get().partitionId(), 0
        for batch, texts in pieces(batches, "text"):
            rows = [b"".join(map(ids_of.__getitem__, _words(t))) + end for t in texts]
            sizes = np.array([len(r) // 4 for r in rows])
            ids = np.frombuffer(b"".join(rows), "<u4")
            yield pa.record_batch([pa.array([part]), pa.array([start]), pa.array([batch.column("doc_id").to_pylist()]),
                                   pa.array([sizes]), pa.array([planes(ids)], pa.list_(pa.binary()))],
                                  ["part", "start", "doc_ids", "sizes", "planes"])
            start += len(ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    (documents.select("doc_id", "text").orderBy("doc_id")
     .mapInArrow(chunks, f"part long, start long, doc_ids array<{kind}>, sizes array<long>, planes array<binary>").write.parquet(path))


def read_tokens(table: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` for each stored document, from the written table.

    ``start`` counts the ids of all documents before it.
    """
    sizes = table.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids")).groupBy("part").agg(F.sum("ids").alias("ids"))
    before = sizes.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))  # a row per file

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_planes(row["planes"])
                ends = np.cumsum(row["sizes"])
                starts = ends - row["sizes"]
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
                yield pa.record_batch([pa.array(row["doc_ids"], kind), pa.array(starts + row["start"] + row["before"]),
                                       pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    spark_kind = table.schema["doc_ids"].dataType.elementType
    kind = to_arrow_type(spark_kind)
    return (table.join(before, "part").mapInArrow(
        documents, f"doc_id {spark_kind.simpleString()}, start long, n_tokens long, ids_crc32 long"))
