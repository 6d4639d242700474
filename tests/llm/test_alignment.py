"""Tokenizer alignment against a walk over both token lists, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fdscope.llm.alignment import Fragment, align_tokenizers, aligner, ranges

WORDS = ["river", "stone,", "Été", "walks", "unbelievably.", "lamp", "über", "seven", "1234", "(of)", "it's"]
TEXTS = [None, "", " ", " two  blanks ", "tab\tand\nline\n\nend\n", "▁marker", "x", "a\x00b", "数学 🙂 naïve",
         "<s> <|endoftext|> </s>", "word " * 3000, "no" * 4000]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "ly", "\nand"]) for _ in range(n))


def plain_rows(rows):
    """The whole result for ``rows`` of id and text, by walking along both token lists."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tools, found, counts = aligner(None, None), [], Counter()
    for doc_id, text in rows:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes, b_bytes = [tools.a_bytes[i] for i in a], [tools.b_bytes[i] for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            found.append((doc_id, 0, 0, [], None))
            continue
        i = j = a_end = b_end = 0
        links, groups, group = [], [], ([], [])
        while i < len(a) or j < len(b):
            if a_end <= b_end:
                a_end, i, took_a = a_end + len(a_bytes[i]), i + 1, True
                group[0].append(str(a[i - 1]))
            else:
                took_a = False
            if b_end < a_end and (not took_a or j == 0 or not group[1]):
                b_end, j = b_end + len(b_bytes[j]), j + 1
                group[1].append(str(b[j - 1]))
            links.append((a[i - 1], b[j - 1]))
            if a_end == b_end:
                groups.append("|".join(map(",".join, group)))
                group = ([], [])
        counts.update(links)
        found.append((doc_id, len(a), len(b), links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return sorted(repr((
        doc_id, n_a, n_b, len(groups or ()), len(links), sum(counts[x] == most[x[1]] for x in links),
        sum(counts[x] for x in links), "" if groups is None else hashlib.sha256(";".join(groups).encode()).hexdigest()))
        for doc_id, n_a, n_b, links, groups in found)


@pytest.mark.parametrize("characters", [65_536, 300])
def test_alignment_equals_a_walk_over_the_tokens(spark, characters):
    rows = [*enumerate(TEXTS + [prose(s, 60 + 20 * s) for s in range(12)]), (None, "no id"), (14, prose(2, 100))]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, n_a int").repartition(3)
    found = align_tokenizers(docs, range_characters=characters)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain_rows(rows)


def test_an_empty_table_stays_empty(spark):
    assert align_tokenizers(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_fragments_join_in_any_order():
    tools, text = aligner(None, None), prose(5, 900)
    parts = [tools.stretch(*x) for x in ranges(text, 100)]
    # some ranges end where only one tokenizer allows it, and so leave an open group
    assert any(len(x.a) > x.ends[:, 0].sum() or len(x.b) > x.ends[:, 1].sum() for x in parts)
    whole = tools.text(text)
    joined = tools.joined
    left = reduce(joined, parts)
    right = reduce(lambda later, part: joined(part, later), reversed(parts))
    empty = Fragment(*(np.empty(0, "<u4"),) * 2, np.empty((0, 2), "<u4"))
    for other in (left, right, joined(empty, left), joined(left, empty)):
        assert all(np.array_equal(x, y) for x, y in zip(whole, other))
