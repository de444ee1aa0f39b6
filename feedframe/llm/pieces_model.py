"""Encode texts into the pieces of a SentencePiece model, and decode them again.

An Aho-Corasick automaton over all pieces reads a word once. At each position its
output links list every piece that ends there, and each of them may improve the best
score of a segmentation up to that position. Text that no piece covers becomes byte
pieces, so that decoding always gives back the text exactly.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from feedframe.llm.word_cache import WordCache
from feedframe.llm.words import pieces

SPACE = "▁"
#: Worse than any piece, so that bytes are used only where nothing else fits.
BYTE_SCORE = -1e12
#: No piece goes on over a space or has a line break, so these parts are encoded one by one.
PART = re.compile(r" *[^ \n]+| +|\n")


class PieceModel:
    """The pieces of a SentencePiece model file."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.automaton, self.byte_ids, self.texts = ahocorasick.Automaton(), [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.texts.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE) or "\n" in piece:
                self.texts.append(b"")
            else:
                self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
                self.texts.append(piece.replace(SPACE, " ").encode())
        self.automaton.make_automaton()
        self.parts = WordCache(lambda part: np.array(self.segment(part), np.int32).tobytes())

    def segment(self, part: str) -> list[int]:
        """Ids of the best-scoring segmentation; of equal ones, that with the longer last piece."""
        text = part.replace(SPACE, "\n").replace(" ", SPACE)  # a space mark in the text itself has no piece
        best = [0.0] + [-np.inf] * len(text)
        step: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        done = 0

        def fill(upto: int) -> None:
            """Bytes wherever no piece has ended."""
            nonlocal done
            while done < upto:
                done += 1
                if best[done - 1] + BYTE_SCORE > best[done]:
                    best[done], step[done] = best[done - 1] + BYTE_SCORE, (1, -1)

        for last, (length, score, number) in self.automaton.iter(text):
            fill(last)
            if best[last + 1 - length] + score > best[last + 1]:
                best[last + 1], step[last + 1] = best[last + 1 - length] + score, (length, number)
        fill(len(text))
        ids: list[int] = []
        at = len(text)
        while at:
            length, number = step[at]
            ids += [number] if number >= 0 else [self.byte_ids[b] for b in reversed(part[at - 1].encode())]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids; a space is put before the text, as the model expects for its first word."""
        return np.frombuffer(b"".join(map(self.parts.__getitem__, PART.findall(" " + text))) if text else b"", np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist()))[1:].decode()


@functools.cache
def load(path: str) -> PieceModel:
    return PieceModel(path)


def encoded_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, text, piece_ids, n_pieces`` for each row of ``documents(doc_id, text)``.

    ``text`` is decoded from the ids and equals the input, null texts being empty. Empty
    texts have no ids. Other columns are ignored. Every executor needs the model file.
    """
    def encode(batches):
        model = load(model_path)
        for batch, texts in pieces(batches, "text"):
            ids = [model.encode(t.decode()) for t in texts]
            ends = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.record_batch([batch.column("doc_id"), pa.array([model.decode(i) for i in ids]), lists,
                                   pa.array(np.diff(ends), pa.int32())], ["doc_id", "text", "piece_ids", "n_pieces"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, text string, piece_ids array<int>, n_pieces int")
