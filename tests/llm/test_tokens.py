"""Round trips of piece encoding and of stored token ids, on made-up odd texts."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from feedframe.llm.pieces_model import PieceModel, encoded_documents
from feedframe.llm.token_store import read_tokens, write_tokens
from feedframe.session import run_dir

TEXTS = [None, "", " ", "  a  b\n\n c ", "The cat's hat, it's <|endoftext|> 12!?", "▁x▁", "é́ ß ﬁ İ", "日本語 テキスト 𝄞", "a b\x0bc\x1cd",
         "word... WORD!! word's 'tis", "x" * 5000, "tab\tand\r\nbreak", "A <|ENDOFTEXT|> b", "X<|endoftext|>Y <|StartOfText|>"]


def rows(spark):
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("abE é.,'!\n \t19", k=rng.randrange(300))) for _ in range(100)]
    return spark.createDataFrame([(i * 7 % 1009, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)


def test_pieces_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = rows(spark)
    got = {r.doc_id: r for r in encoded_documents(docs, path).collect()}
    for r in docs.collect():
        assert got[r.doc_id].text == (r.text or "")
        assert got[r.doc_id].n_pieces == len(got[r.doc_id].piece_ids)


def test_segmentation_is_best():
    """Against trying every segmentation of short words."""
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    scores = {p: s for p, (_, s, _) in ((k, model.automaton.get(k)) for k in model.automaton.keys())}

    def best(word):
        return max((scores.get(word[:i], -1e12) + (best(word[i:]) if i < len(word) else 0) for i in range(1, len(word) + 1)
                    if word[:i] in scores or i == 1), default=0)

    by_id = {v[2]: v[1] for v in model.automaton.values()}
    for word in (" the", " there", "ing", " anoner", " thhaea", "quz"):
        assert sum(by_id[i] for i in model.segment(word)) == best(word.replace(" ", "▁"))


def test_stored_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs, out = rows(spark), run_dir(spark, "tokens")
    write_tokens(docs, out, path, 2)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(read_tokens(spark.read.parquet(out)).collect())
    for r, doc in zip(got, sorted(docs.collect()), strict=True):
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert tuple(r) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), doc.text
        start += len(ids)
    out = run_dir(spark, "tokens")
    write_tokens(docs.limit(0), out, path, 2)
    assert read_tokens(spark.read.parquet(out)).collect() == []
