"""SentencePiece encoding and decoding through a table of distinct chunks.

A piece never spans the end of one word and the white-space marker of the next, so each marked
word is segmented on its own: a distinct word is encoded once, kept in a table, and its ids are
put back at every place where the word stands.  The table lives in the Python worker, serves all
the tasks it runs, and starts again when it reaches ``TABLE_WORDS`` entries, which bounds memory
and changes no result.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_WORDS = 300_000
MARKER = "▁"
# white space that is more than one blank or line break between two words
_UNEVEN = ("  ", " \n", "\n ", "\n\n", MARKER)


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


class ChunkTable(dict):
    """Ids of each distinct chunk: a word after a blank, or a line break and the word after it."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model = model

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        ids = self.model.encode(chunk)
        if chunk[0] == "\n":
            del ids[0]  # the marker that the model puts before any text
        self[chunk] = found = _as_bytes(ids)
        return found


class ChunkEncoder:
    """Encodes texts exactly as the model does, segmenting each distinct chunk once."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.splits = not any(re.search(f"[^{MARKER}]{MARKER}|\n", p) for p in pieces)
        self.table = ChunkTable(self.model)
        self.begin, self.end = (
            _as_bytes([x]) for x in (self.model.bos_id(), self.model.eos_id()))

    def encode(self, text: str) -> bytes:
        """Ids with begin and end ids, as little-endian unsigned 32-bit integers."""
        if not (self.splits and text.strip(" \n") == text != "") or any(x in text for x in _UNEVEN):
            body = _as_bytes(self.model.encode(text))
        else:
            chunks = text.replace("\n", " \n").split(" ")
            body = b"".join(map(self.table.__getitem__, chunks))
        return self.begin + body + self.end

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def chunk_encoder(model_file: str | None) -> ChunkEncoder:
    """The worker's encoder for a model; by default the 32k-piece one in ``TOKENIZER_DIR``."""
    return ChunkEncoder(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode_pieces(docs: DataFrame, model_file: str | None = None, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every text: id, ``ids`` (little-endian unsigned 32-bit, as binary), ``n_tokens``.

    ``model_file`` must be readable by every executor.  A NULL text counts as empty and gives the
    begin and end ids alone.  Every input row gives one row; other columns are left out.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def encode(batches):
        encoder = chunk_encoder(model_file)
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array([len(x) // 4 for x in ids], pa.int64())], ["doc_id", "ids", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, ids binary, n_tokens bigint")


def decode_pieces(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The table of ``encode_pieces`` with the decoded ``text`` beside the ids."""
    def decode(batches):
        encoder = chunk_encoder(model_file)
        for batch in batches:
            text = [encoder.decode(x.as_py()) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())],
                                             [*batch.schema.names, "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.mapInArrow(decode, f"doc_id {kind}, ids binary, n_tokens bigint, text string")
