"""Helpers the operators of this package share: table access, checkpoints, folds and text blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path

BLOCK_BYTES = 4_000_000  # text handled at once inside a task; one longer text is its own block
PARTS = 64  # tasks that may share the rows of one key in a join


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, with its lineage cut."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_path(df.sparkSession, "checkpoints"))
    return df.checkpoint()


def _part(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")


def parts_used(spread_by: str) -> Column:
    """Aggregate naming, as bits, the parts that a group's rows fall in by their ``spread_by``."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _part(spread_by)))


def join_in_parts(rows: DataFrame, groups: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Join ``rows`` to the one row that ``groups`` has for their ``key``, a large group in many tasks.

    ``groups`` has a column ``parts`` made by ``parts_used(spread_by)``.  Its rows are repeated once
    for each part in use, so small groups cost no more than their own rows.  Their number grows with
    the table and what Spark expects of it can be far too low, so they are never sent to every task.
    """
    used = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda part: F.getbit("parts", part) == 1)
    groups = groups.withColumn("part", F.explode(used)).drop("parts")
    return rows.withColumn("part", _part(spread_by)).join(groups.hint("merge"), [key, "part"]).drop("part")


def fold(doc_id: str, folds: int) -> Column:
    """Which of ``folds`` folds a document falls in: crc32 of its id as text; NULL ids fall in 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: first row, UTF-8 bytes, text offsets.

    NULL texts count as empty.  A block holds at most ``BLOCK_BYTES`` unless one text is longer.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


LETTERS = (np.arange(256) >= 128) | np.isin(np.arange(256), [*range(48, 58), *range(97, 123)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the accented capitals of Western European languages lowered."""
    data = _LOWER[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = data[accented]
    data[accented[(capital < 0x9F) & (capital != 0x97)]] += 0x20
    return data


def words_of(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of bytes whose entry in the 256-long table ``inside`` is true: start, end, text.

    A run never crosses from one text into the next.
    """
    mark = np.zeros(len(data) + 1, bool)
    mark[:-1] = inside[data]
    starts_text = np.zeros(len(data) + 1, bool)
    starts_text[offsets] = True
    begins = mark.copy()
    begins[1:] &= ~mark[:-1] | starts_text[1:]
    ends = ~mark[1:] | starts_text[1:]
    start = np.flatnonzero(begins[:-1])
    end = np.flatnonzero(mark[:-1] & ends) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


_BASE = 0x9E3779B97F4A7C15  # odd, so that powers have an inverse modulo 2**64


class SpanHash:
    """64-bit polynomial hashes of many byte spans of one block at once."""

    def __init__(self, data: np.ndarray) -> None:
        n = len(data) + 1
        self._inverse = _powers(pow(_BASE, -1, 2**64), n)
        terms = _powers(_BASE, n)[:-1] * (data.astype(np.uint64) + np.uint64(1))
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        mixed = (self._sums[end] - self._sums[start]) * self._inverse[start]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(_BASE)


_power_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for blocks of the usual length."""
    table = _power_tables.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= BLOCK_BYTES + 1:
            _power_tables[base] = table
    return table[:n]


