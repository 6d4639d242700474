"""Token ids of whole texts in compressed bit-plane files.

Documents are written in ascending order of their ids.  A file row holds whole documents: their
ids and lengths, and the token ids cut into blocks of a fixed size.  Each block is transposed
into byte planes (all low bytes, then all second bytes, ...), and each plane is compressed on its
own, since the planes of a vocabulary's ids differ much in how well they pack.  An index beside
the files gives, for each row, the number of tokens before it in the whole corpus.  Rows are kept
in Parquet, so any store Spark writes to can hold them and a retried task replaces its own output.
"""

from __future__ import annotations

import os
import sys
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TABLE_WORDS = 1_000_000
BLOCK_IDS = 65_536
ROW_IDS = 4 * BLOCK_IDS  # a row is closed by the document that reaches this
_FILES = ("shard int, row int, start_in_shard bigint, n_tokens bigint, doc_ids array<{}>, "
          "lengths array<bigint>, planes array<binary>")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves, others from 256 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return {byte: 256 + k for k, byte in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


class WordTable(dict):
    """Ids of each distinct chunk of a text: a word after a blank, or a line break and a word.

    The tokenizer never joins a non-blank and the white space after it in one token, so chunks
    encode alone.  The table starts again at ``TABLE_WORDS`` entries; no result depends on that.
    """

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= TABLE_WORDS:
            self.clear()
        if chunk.isalpha():
            found = self._token_ids(" " + chunk)
        elif chunk[-1] in ".," and chunk[:-1].isalpha():
            found = self[chunk[:-1]] + self._token_ids(chunk[-1])
        else:
            found = self._encode(chunk if chunk[0] == "\n" else " " + chunk)
        self[chunk] = found
        return found

    def _token_ids(self, part: str) -> bytes:
        """Ids of a part that the tokenizer's first step leaves whole."""
        return _as_bytes([t.id for t in self.tokenizer.model.tokenize(
            part.encode().decode("latin-1").translate(_BYTE_LETTERS))])

    def _encode(self, text: str) -> bytes:
        return _as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        if text.strip() != text or any(x in text for x in ("  ", " \n", "\n ", "\n\n", *self.added)) \
                or not text:
            return self._encode(text)
        first, *chunks = text.replace("\n", " \n").split(" ")
        return self._encode(first) + b"".join(map(self.__getitem__, chunks))


def _as_bytes(ids: list[int]) -> bytes:
    return array("I", ids).tobytes() if sys.byteorder == "little" else np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_table(tokenizer_file: str | None) -> WordTable:
    """The worker's table for a tokenizer; by default the 50k byte-level one in ``TOKENIZER_DIR``."""
    return WordTable(tokenizer_file
                     or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def to_planes(ids: bytes) -> list[bytes]:
    """Four compressed byte planes for each block of ``BLOCK_IDS`` ids."""
    pack = zstandard.ZstdCompressor(level=1).compress
    values = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [pack(plane.tobytes()) for first in range(0, len(values), BLOCK_IDS)
            for plane in values[first:first + BLOCK_IDS].T]


def from_planes(planes: list[bytes]) -> bytes:
    """The ids that ``to_planes`` packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    return b"".join(
        np.stack([np.frombuffer(unpack(x), np.uint8) for x in planes[k:k + 4]], axis=1).tobytes()
        for k in range(0, len(planes), 4))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, *,
                      end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write files and index into ``folder``.

    NULL texts count as empty.  Rows with equal ids are ordered by their texts' hashes, NULL ids
    come first, and every input row is written.  ``tokenizer_file`` must be readable everywhere.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]

    def pack(batches):
        shard, row, before = TaskContext.get().partitionId(), 0, 0
        table, end = word_table(tokenizer_file), _as_bytes([end_id])
        doc_ids, texts, size = [], [], 0

        def packed():
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([row], pa.int32()),
                pa.array([before], pa.int64()), pa.array([size], pa.int64()),
                pa.array([doc_ids], pa.list_(kind)),
                pa.array([[len(x) // 4 for x in texts]], pa.list_(pa.int64())),
                pa.array([to_planes(b"".join(texts))], pa.list_(pa.binary()))],
                ["shard", "row", "start_in_shard", "n_tokens", "doc_ids", "lengths", "planes"])

        for batch in batches:
            kind = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = table.encode(text.as_py() or "") + end
                doc_ids.append(doc_id)
                texts.append(ids)
                size += len(ids) // 4
                if size >= ROW_IDS:
                    yield packed()
                    row, before, doc_ids, texts, size = row + 1, before + size, [], [], 0
        if texts:
            yield packed()

    schema = _FILES.format(docs.schema["doc_id"].dataType.simpleString())
    (docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, schema)
     .write.option("compression", "uncompressed").parquet(f"{folder}/tokens"))
    rows = docs.sparkSession.read.parquet(f"{folder}/tokens")
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("size"))  # a row for each file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    (rows.join(shards, "shard")
     .select("shard", "row", (F.col("first") + F.col("start_in_shard")).alias("start"), "n_tokens")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files in ``folder``: id, ``start`` (tokens before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    rows = (spark.read.parquet(f"{folder}/tokens").select("shard", "row", "doc_ids", "lengths", "planes")
            .join(spark.read.parquet(f"{folder}/index").select("shard", "row", "start"),
                  ["shard", "row"]))

    def unpack(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                lengths = batch.column("lengths")[k].values.to_numpy()
                ids = from_planes(batch.column("planes")[k].as_py())
                ends = np.cumsum(lengths)
                cut = pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends, lengths)], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_ids")[k].values,
                     pa.array(ends - lengths + batch.column("start")[k].as_py()), cut],
                    ["doc_id", "start", "ids"])

    kind = rows.schema["doc_ids"].dataType.elementType.simpleString()
    return rows.mapInArrow(unpack, f"doc_id {kind}, start bigint, ids binary")
