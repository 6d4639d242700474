"""Very long words, large benchmarks and scored vocabularies, on input made up for the tests."""

import os
import random
import string

from pyspark.sql import functions as F

from fdscope.llm import decontamination, token_counts
from fdscope.llm.decontamination import find_benchmark_passages
from fdscope.llm.shared import join_in_parts, parts_used
from fdscope.llm.token_counts import MARKER, WordTrie

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_a_very_long_word_leaves_only_its_first_letters(monkeypatch):
    draw = random.Random(6)
    words = ["".join(draw.choices(string.ascii_letters + "é数", k=200_000)), "abab" * 5_000, "a" * 999, "a" * 1_001]
    bounded = WordTrie(MODEL)
    counts = [bounded[w] for w in words]
    assert len(bounded.best) < 4_100 and max(map(len, bounded)) < 1_001
    monkeypatch.setattr(token_counts, "SHARED_LETTERS", 10**9)
    assert counts == [WordTrie(MODEL)[w] for w in words]


class Pieces:
    """A unigram vocabulary made up for the test: two control pieces, then pieces with log probabilities."""

    found = [("<unk>", 0.0), ("<s>", 0.0), (MARKER, -2.0), ("a", -1.5), ("b", -1.5), ("ab", -3.5), (MARKER + "ab", -4.9)]

    def __init__(self, model_file):
        self.get_piece_size = lambda: len(self.found)
        self.get_score = lambda i: self.found[i][1]
        self.id_to_piece = lambda i: self.found[i][0]
        self.is_control, self.is_unknown, self.is_byte = (lambda i: i == 1), (lambda i: i == 0), (lambda i: False)


def test_a_unigram_vocabulary_keeps_its_own_scores(monkeypatch):
    monkeypatch.setattr(token_counts.sentencepiece, "SentencePieceProcessor", Pieces)
    trie = WordTrie("made up")
    # "ab" is likelier as two letters, but not at the start of a word; "é" has no piece
    assert [trie[w] for w in ("ab", "abab", "ba", "éa")] == [1, 3, 3, 3]


def test_a_benchmark_in_several_sets_gives_the_same_passages(spark, monkeypatch):
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(20)) for _ in range(9)]
    benchmark = spark.createDataFrame([*enumerate(texts), (None, texts[0]), (10, None)], "item_id int, text string")
    docs = spark.createDataFrame([(i, f"before {t} after", "x") for i, t in enumerate(texts)] + [(9, None, "x")],
                                 "doc_id int, text string, item_id string")
    whole = find_benchmark_passages(docs, benchmark).collect()
    assert len(whole) == 10
    for name, limit in (("ITEMS_AT_ONCE", 4), ("LETTERS_AT_ONCE", 250)):
        with monkeypatch.context() as smaller:
            smaller.setattr(decontamination, name, limit)
            assert sorted(map(repr, find_benchmark_passages(docs, benchmark).collect())) == sorted(map(repr, whole))


def test_group_summaries_are_not_sent_to_every_task(spark):
    rows = spark.range(1000).selectExpr("id % 10 AS key", "id AS member")
    groups = rows.groupBy("key").agg(F.max("member").alias("most"), parts_used("member").alias("parts"))
    joined = join_in_parts(rows, groups, "key", "member")
    assert joined.where("most = 990 + key").count() == 1000
    joined.collect()
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()
