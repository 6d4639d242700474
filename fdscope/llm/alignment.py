"""Tokens of two tokenizers aligned over the bytes they share.

A stretch of text gives a fragment: the tokens of both tokenizers, cut into groups where tokens of
both end at the same byte.  What comes before its first cut is an open prefix and what comes after
its last an open suffix; in between the groups are closed.  Fragments join associatively: closed
groups stay, and an open suffix is aligned anew with the open prefix that follows.  So very long texts
are cut into ranges that separate tasks align and a tree of joins puts together.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .pieces import ChunkEncoder
from .shared import saved
from .token_files import WordTable

RANGE_CHARACTERS = 65_536  # longer texts are cut into ranges of about this length
FAN_IN = 16  # fragments that one task joins at a time
FREQUENT = 65_536  # commonest id pairs, whose counts every task holds (about 1 MB)
# places where a text can be cut without changing any token: before a blank inside a line for both
# tokenizers, and for the byte-level one also between a letter and a punctuation mark
_PIECE_CUT = re.compile(r"[\w!-~](?= [\w!-~])")
_BYTE_CUT = re.compile(r"[\w!-~](?= [\w!-~])|[A-Za-z](?=[,.;:])")
_UNEVEN = ("  ", " \n", "\n ", "\n\n")


class Fragment(NamedTuple):
    """Token ids of both tokenizers, and for each common end the tokens of both since the last.

    The second tokenizer's tokens start ``gap`` bytes after the first's.
    """

    a: np.ndarray
    b: np.ndarray
    ends: np.ndarray
    gap: int = 0

    def packed(self) -> tuple[bytes, bytes, bytes]:
        return self.a.tobytes(), self.b.tobytes(), self.ends.tobytes()


def unpacked(a: bytes, b: bytes, ends: bytes, gap: int = 0) -> Fragment:
    return Fragment(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4"), np.frombuffer(ends, "<u4").reshape(-1, 2), gap)


class Aligner:
    """Encodes texts with both tokenizers and aligns their tokens."""

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.words = WordTable(byte_file)
        self.words.tokenizer.encode_special_tokens = True  # their strings are plain text here
        self.words.added = []
        self.pieces = ChunkEncoder(piece_file)
        letters = {chr(b): b for b in range(256)}
        letters |= {chr(256 + k): b for k, b in enumerate([*range(33), *range(127, 161), 173])}
        tokens = self.words.tokenizer.get_vocab(with_added_tokens=True)
        self.a_bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            self.a_bytes[i] = bytes(letters[c] for c in token)
        model = self.pieces.model
        self.b_bytes = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                        else model.id_to_piece(i).replace("▁", " ").encode()
                        for i in range(model.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in names]) for names in (self.a_bytes, self.b_bytes))
        # an id as it stands in the text of a group: inside it, and at the end of its A or B part
        self.names = [np.array([f"{i}{mark}" for i in range(max(len(tokens), len(self.b_bytes)) + 1)], object)
                      for mark in ",|;"]

    def _matched(self, a: bytes, b: bytes, a_text: str, b_text: str, gap: int = 0) -> Fragment | None:
        """The fragment of encoded texts, the second of which starts ``gap`` bytes later; None
        where the bytes of the tokens differ from the text."""
        a, b = np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")
        if (b"".join(map(self.a_bytes.__getitem__, a.tolist())) != a_text.encode()
                or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != b_text.encode()):
            return None
        return Fragment(a, b, self._common_ends(a, b, gap), gap)

    def _common_ends(self, a: np.ndarray, b: np.ndarray, gap: int) -> np.ndarray:
        at = np.intersect1d(np.cumsum(self.a_sizes[a]), gap + np.cumsum(self.b_sizes[b]),
                            assume_unique=True, return_indices=True)[1:]
        return np.diff(np.stack(at, axis=1) + 1, axis=0, prepend=0).astype("<u4")

    def joined(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two stretches that follow each other."""
        if not len(left.a) + len(left.b):
            return right
        (a_closed, b_closed), (a_open, b_open) = left.ends.sum(0), (
            right.ends[0] if len(right.ends) else (len(right.a), len(right.b)))
        between = self._common_ends(np.concatenate([left.a[a_closed:], right.a[:a_open]]),
                                    np.concatenate([left.b[b_closed:], right.b[:b_open]]),
                                    0 if len(left.ends) else left.gap)
        return Fragment(np.concatenate([left.a, right.a]), np.concatenate([left.b, right.b]),
                        np.concatenate([left.ends, between, right.ends[1:]]), left.gap)

    def stretch(self, a_text: str, b_text: str, gap: int) -> Fragment | None:
        """The fragment of a range of a text: what each tokenizer encodes of it, blank included."""
        return self._matched(self.words.encode(a_text), self.pieces.encode(b_text[1:])[4:-4], a_text, b_text, gap)

    def text(self, text: str) -> Fragment | None:
        """The fragment of a whole text after a blank; None where a tokenizer changes the text."""
        if text.strip() != text or any(x in text for x in _UNEVEN):
            return self.stretch(" " + text, " " + text, 0)
        a = b"".join(map(self.words.__getitem__, text.replace("\n", " \n").split(" ")))
        return self._matched(a, self.pieces.encode(text)[4:-4], " " + text, " " + text)

    def links(self, found: Fragment) -> np.ndarray:
        """Every pair of overlapping tokens as one number: A's id in the high half, B's in the low."""
        a_ends, b_ends = np.cumsum(self.a_sizes[found.a]), np.cumsum(self.b_sizes[found.b])
        at = np.union1d(a_ends, b_ends)
        return found.a[np.searchsorted(a_ends, at)].astype(np.int64) << 32 | found.b[np.searchsorted(b_ends, at)]

    def groups(self, found: Fragment) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        a_ends, b_ends = np.cumsum(found.ends, axis=0, dtype=np.int64).T
        inside, a_last, b_last = self.names
        out = np.empty(len(found.a) + len(found.b), object)
        a_names, b_names = inside[found.a], inside[found.b]
        a_names[a_ends - 1], b_names[b_ends - 1] = a_last[found.a[a_ends - 1]], b_last[found.b[b_ends - 1]]
        a_first, b_first = a_ends - found.ends[:, 0], b_ends - found.ends[:, 1]
        out[np.arange(len(found.a)) + np.repeat(b_first, found.ends[:, 0])] = a_names
        out[np.arange(len(found.b)) + np.repeat(a_first + found.ends[:, 0], found.ends[:, 1])] = b_names
        return "".join(out.tolist())[:-1]


@lru_cache(maxsize=2)
def aligner(byte_file: str | None, piece_file: str | None) -> Aligner:
    """The worker's aligner; by default for the 50k byte-level and 32k-piece files in ``TOKENIZER_DIR``."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    return Aligner(byte_file or os.path.join(folder, "byte_bpe_50k.json"),
                   piece_file or os.path.join(folder, "piece_bpe_32k.model"))


def ranges(text: str, characters: int = RANGE_CHARACTERS) -> Iterator[tuple[str, str, int]]:
    """Cut a text, after a blank, where each tokenizer allows it: both their parts, and the bytes
    by which the second starts later."""
    a_first = b_first = 0
    text = " " + text
    while True:
        edge = max(a_first, b_first) + characters
        cut = _PIECE_CUT.search(text, edge)
        a_last, b_last = (_BYTE_CUT.search(text, edge).end(), cut.end()) if cut else (len(text), len(text))
        yield text[a_first:a_last], text[b_first:b_last], len(text[a_first:b_first].encode())
        if not cut:
            return
        a_first, b_first = a_last, b_last


_ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
            "links array<struct<pair:bigint,n:bigint>>")


def align_tokenizers(docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, *,
                     range_characters: int = RANGE_CHARACTERS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (A) and a SentencePiece model (B) over every text.

    Both encode a blank and the text.  Returns per row ``doc_id``; the tokens ``n_a`` and ``n_b``;
    ``n_groups`` between common ends; ``n_links``, pairs of tokens that overlap; ``n_best``, links
    whose ids are linked as often in the whole table as any with that B id; ``count_sum``, how often
    the ids of each link are linked, summed up; and ``groups_sha256`` of the groups as text.

    NULL and empty texts, and texts that a tokenizer changes, have zeros and an empty hash.  Every
    input row gives one output row.  Both files must be readable by every executor.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("text") > range_characters, F.lit(False))

    def described(ids: pa.Array, found: Iterator[Fragment | None]) -> pa.RecordBatch:
        tools, rows = aligner(byte_file, piece_file), []
        for fragment in found:
            if fragment is None:
                rows.append((0, 0, 0, "", []))
                continue
            pairs, n = np.unique(tools.links(fragment), return_counts=True)
            rows.append((len(fragment.a), len(fragment.b), len(fragment.ends),
                         hashlib.sha256(tools.groups(fragment).encode()).hexdigest(), (pairs, n)))
        *plain, links = zip(*rows)
        pairs, n = (np.concatenate([x[k] for x in links if len(x)] or [np.empty(0, np.int64)]) for k in (0, 1))
        offsets = np.cumsum([0, *(len(x[0]) if len(x) else 0 for x in links)])
        pairs = pa.StructArray.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])
        return pa.RecordBatch.from_arrays(
            [ids, *map(pa.array, plain), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)],
            ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    def align(batches):
        tools = aligner(byte_file, piece_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                some = batch.slice(first, 512)
                yield described(some.column("doc_id"), (
                    tools.text(t.as_py()) if t.as_py() else None for t in some.column("text")))

    def finish(batches):
        for batch in batches:
            for some in (batch.slice(k, 1) for k in range(batch.num_rows)):
                packed = [some.column(c)[0].as_py() for c in ("a", "b", "ends")]
                yield described(some.column("doc_id"), [None if None in packed else unpacked(*packed)])

    short = docs.where(~is_long).mapInArrow(align, f"doc_id {kind}, {_ALIGNED}")
    whole = _long_fragments(docs.where(is_long), kind, range_characters, byte_file, piece_file)
    aligned = saved(short.union(whole.mapInArrow(finish, f"doc_id {kind}, {_ALIGNED}"))
                    .withColumn("row", F.monotonically_increasing_id()))
    totals = _link_totals(aligned.select("row", F.inline("links")))
    number = (F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum"))
    return aligned.join(totals, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *number, "groups_sha256")


def _long_fragments(docs: DataFrame, kind: str, characters: int, byte_file: str | None,
                    piece_file: str | None) -> DataFrame:
    """One packed fragment per text, its ranges aligned by separate tasks and joined in a tree."""
    def cut(batches):
        for batch in batches:
            for row, doc_id, text in zip(*map(batch.column, ("row", "doc_id", "text"))):
                for part, (a, b, gap) in enumerate(ranges(text.as_py(), characters)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x], t) for x, t in ((row.as_py(), pa.int64()), (doc_id.as_py(), doc_id.type),
                                                       (part, pa.int32()), (a, pa.string()), (b, pa.string()),
                                                       (gap, pa.int64()))],
                        ["row", "doc_id", "part", "a", "b", "gap"])

    def align(batches):
        tools = aligner(byte_file, piece_file)
        for batch in batches:
            found = [tools.stretch(*(x.as_py() for x in some)) for some in zip(*map(batch.column, "a b gap".split()))]
            packed = zip(*(x.packed() if x else (None,) * 3 for x in found))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, ("row", "doc_id", "part", "gap")), *(pa.array(x, pa.binary()) for x in packed)],
                ["row", "doc_id", "part", "gap", "a", "b", "ends"])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts, packed = parts.sort_values("part"), (None,) * 3
        if parts["ends"].notna().all():
            fragments = map(unpacked, *(parts[c] for c in ("a", "b", "ends", "gap")))
            packed = reduce(aligner(byte_file, piece_file).joined, fragments).packed()
        return parts[:1].assign(part=parts["part"].iloc[0] // FAN_IN,
                                **{c: [x] for c, x in zip(("a", "b", "ends"), packed)})

    texts = docs.withColumn("row", F.monotonically_increasing_id())
    stretches = saved(texts.mapInArrow(cut, f"row bigint, doc_id {kind}, part int, a string, b string, gap bigint"))
    schema = f"row bigint, doc_id {kind}, part int, gap bigint, a binary, b binary, ends binary"
    fragments = stretches.repartition("row", "part").mapInArrow(align, schema)
    most = stretches.agg(F.max("part")).first()[0] or 0
    while most:
        fragments = fragments.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(join, schema)
        most //= FAN_IN
    return fragments


def _link_totals(links: DataFrame) -> DataFrame:
    """``row``, ``n_links``, ``n_best`` and ``count_sum`` from a row's id pairs and their numbers.

    The commonest pairs stand in most texts; their counts go to every task, so that only the links
    of rarer pairs are shuffled to meet theirs.
    """
    of_piece = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = saved(links.groupBy("pair").agg(F.sum("n").alias("count"))
                   .withColumn("best", F.col("count") == F.max("count").over(of_piece)))
    frequent = F.broadcast(counts.orderBy(F.desc("count"), "pair").limit(FREQUENT))
    known = links.join(frequent, "pair").union(
        links.join(frequent, "pair", "left_anti").join(counts, "pair"))
    return known.groupBy("row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
