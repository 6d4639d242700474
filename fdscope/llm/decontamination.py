"""Benchmark passages inside documents, found by SimHash windows as long as the items.

A window slides over a document for each length that benchmark items have.  Its 64-bit SimHash is
looked up in an index of item fingerprints cut into blocks of bits: two fingerprints within the
radius must nearly agree in one block, so probing every block with its few nearest values misses
none.  Items found that way are verified exactly by the weighted similarity of word shingles.
Windows with too few shingles of any item to reach the least similarity are passed over unhashed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from .shared import LETTERS, SpanHash, lower_case, saved, text_blocks, words_of

ITEMS_AT_ONCE, LETTERS_AT_ONCE = 20_000, 20_000_000
_PARTS, _PART_BITS = 8, 8


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingle counts over the larger of the two counts."""
    shared = sum((a & b).values())
    return shared / max(1, a.total() + b.total() - shared)


class ItemIndex:
    """Fingerprints of benchmark items by length in words, cut into blocks of bits."""

    def __init__(self, items: list[tuple[object, str]], shingle_words: int, radius: int,
                 least_words: int = 1) -> None:
        self.least_words = least_words
        self.radius, self.ids, self.shingles, self.prints = radius, [], [], []
        # for each shingle length, for each item length: items by part of the fingerprint
        self.blocks: dict[int, dict[int, dict[tuple[int, int], list[int]]]] = {}
        near = [sum(1 << b for b in flips) for n in range(radius // _PARTS + 1)
                for flips in combinations(range(_PART_BITS), n)]
        known: dict[int, set[int]] = defaultdict(set)
        ids, texts = zip(*items) if items else ((), ())
        for first, _, codes, text in word_codes(pa.array(texts, pa.string())):
            for k in range(int(text.max(initial=-1)) + 1):
                words = codes[text == k]
                if not len(words):
                    continue
                size = min(shingle_words, len(words))
                keys, number = shingle_keys(words, size), len(self.ids)
                value = int(window_prints(keys, len(keys))[0])
                self.ids.append(ids[first + k])
                self.shingles.append(Counter(keys.tolist()))
                self.prints.append(value)
                known[size].update(keys.tolist())
                blocks = self.blocks.setdefault(size, {}).setdefault(len(words), defaultdict(list))
                for part in range(_PARTS):
                    for flip in near:
                        blocks[part, _part(value, part) ^ flip].append(number)
        self.known = {size: np.array(sorted(keys), np.uint64) for size, keys in known.items()}

    def search(self, column: pa.Array, least: float) -> Iterator[tuple[int, object, int, int, float]]:
        """For each item found in a text: row, item id, first word, number of words, similarity."""
        for first, starts, codes, text in word_codes(column):
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            for size, known in self.known.items():
                if len(codes) < size:
                    continue
                keys = shingle_keys(codes, size)
                maybe = np.zeros(2**20, bool)
                maybe[known >> np.uint64(44)] = True
                hits = np.flatnonzero(maybe[keys >> np.uint64(44)])
                hits = hits[np.isin(keys[hits], known) & (text[hits] == text[hits + size - 1])]
                count = np.zeros(len(keys) + 1, np.int64)  # known shingles before each word
                count[hits + 1] = 1
                count = np.cumsum(count)
                apart = np.diff(hits) > max(self.blocks[size])
                for near in np.split(hits, np.flatnonzero(apart | (np.diff(text[hits]) > 0)) + 1):
                    if len(near):
                        row = int(text[near[0]])
                        self._match(keys, count, size, (int(near[0]), int(near[-1]) + size),
                                    (int(starts[row]), int(starts[row + 1])), least, row, best)
            for (row, number), (shared, start, length) in sorted(best.items()):
                yield first + row, self.ids[number], -start - int(starts[row]), length, shared

    def _match(self, keys, count, size, stretch, bounds, least, row, best) -> None:
        """Keep in ``best`` the items that windows over a stretch of a text match.

        Only windows with enough known shingles for the least similarity are hashed.
        """
        for length, blocks in self.blocks[size].items():
            if length < self.least_words and length < bounds[1] - bounds[0]:
                continue  # too short to tell anything about a longer text
            length = min(length, bounds[1] - bounds[0])  # a text shorter than the item is one window
            window = length - size + 1
            at = np.arange(max(bounds[0], stretch[0] - length + 1),
                           min(bounds[1], stretch[1] + length - 1) - length + 1)
            at = at[count[at + window] - count[at] >= least * window]
            if not len(at):
                continue
            prints = window_prints(keys[at[0]:at[-1] + window], window)[at - at[0]]
            for start, value in zip(at.tolist(), prints.tolist()):
                found = {x for part in range(_PARTS) for x in blocks.get((part, _part(value, part)), ())}
                for number in found:
                    if (self.prints[number] ^ value).bit_count() <= self.radius:
                        shared = similarity(Counter(keys[start:start + window].tolist()),
                                            self.shingles[number])
                        match = shared, -start, length
                        if shared >= least and match > best.get((row, number), (0.0,)):
                            best[row, number] = match


def word_codes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts as hashed words: first row, first word of each text, hashes, texts."""
    for first, data, offsets in text_blocks(column):
        data = lower_case(data)
        start, end, text = words_of(data, offsets, LETTERS)
        yield first, np.searchsorted(text, np.arange(len(offsets))), SpanHash(data)(start, end), text


def shingle_keys(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit key for every run of ``size`` hashed words."""
    n = len(codes) - size + 1
    key = np.zeros(n, np.uint64)
    for k in range(size):
        key = (key ^ codes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def window_prints(keys: np.ndarray, window: int) -> np.ndarray:
    """SimHash of every run of ``window`` shingles."""
    mixed = (keys ^ keys >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(33)
    bits = np.unpackbits(mixed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    most = (sums[window:] - sums[:-window]) * 2 > window
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


def _part(value: int, part: int) -> int:
    return value >> part * _PART_BITS & 2**_PART_BITS - 1


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, shingle_words: int = 5,
                            least_similarity: float = 0.8, radius: int = 23, least_words: int = 2,
                            id_col: str = "doc_id",
                            text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text") -> DataFrame:
    """A row for each document and benchmark item found in it, at the item's best match.

    Columns: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.  Words are
    runs of letters and digits, A-Z in lower case.  Items without words and documents without words match nothing;
    repeated documents are reported as often as they stand in the table, equal items once each.
    Items of fewer than ``least_words`` words match only documents that have no more words than they.
    The benchmark is read in sets of up to ``ITEMS_AT_ONCE`` items and about ``LETTERS_AT_ONCE``
    characters, each a pass over the documents.  Passages of all sets but the last are computed
    and saved at once, so tasks and driver hold one set however large the benchmark is.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, "
              f"item_id {items.schema['item_id'].dataType.simpleString()}, "
              "first_word bigint, n_words bigint, similarity double")

    item_type = to_arrow_type(items.schema["item_id"].dataType)

    def passages(some: list[tuple[object, str]]) -> DataFrame:
        def search(batches):
            index = ItemIndex(some, shingle_words, radius, least_words)
            for batch in batches:
                rows = list(zip(*index.search(batch.column("text"), least_similarity)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows[0])), pa.array(rows[1], item_type),
                         *map(pa.array, rows[2:])],
                        ["doc_id", "item_id", "first_word", "n_words", "similarity"])

        return docs.mapInArrow(search, schema)

    found, some, letters = [], [], 0
    for row in items.where("text is not null").toLocalIterator():
        if len(some) == ITEMS_AT_ONCE or letters > LETTERS_AT_ONCE:
            found.append(saved(passages(some)))  # computed now, so that its items can go
            some, letters = [], 0
        some.append((row.item_id, row.text))
        letters += len(row.text)
    return reduce(DataFrame.union, [*found, passages(some)])
