"""Operators on documents against slow and plain versions, on texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fdscope.llm import shared
from fdscope.llm.decontamination import ItemIndex, find_benchmark_passages
from fdscope.llm.near_duplicates import near_duplicate_groups
from fdscope.llm.pieces import decode_pieces, encode_pieces
from fdscope.llm.quality import score_quality
from fdscope.llm.shared import join_in_parts, parts_used
from fdscope.llm.token_counts import count_tokens, word_trie
from fdscope.llm.token_files import read_token_files, write_token_files
from fdscope.llm.toxicity import score_toxicity
from fdscope.session import work_path

WORDS = ["river", "stone", "Été", "walks,", "green", "lamp.", "über", "seven", "quick", "paper", "of", "the"]
ODD = [None, "", " ", "  two  blanks ", "tab\tand\nline\n\nend\n", "▁marker ▁", "a b", "x\x00y",
       "naïve ÉTÉ 数学 🙂", "<s> <|endoftext|> </s>", "it's 1,234.5 — ok", "word " * 30_000]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "ly", "ness", str(draw.randrange(99))])
                    for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Irregular texts, prose, repeated rows, NULL ids and a column whose name clashes."""
    rows = [(i, t, 1) for i, t in enumerate(ODD + [prose(s, 40 + 7 * s) for s in range(20)])]
    rows += [rows[12], (12, prose(99, 9), 1), (None, prose(5, 50), 1), (None, None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, label int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, label int")


def plain_rows(df, *columns):
    return sorted(map(repr, (tuple(r) for r in df.select(*columns).collect())))


def test_pieces_equal_the_library_and_decode(docs, empty):
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = decode_pieces(encode_pieces(docs))
    expected = []
    for doc_id, text, _ in docs.collect():
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        expected.append(repr((doc_id, len(ids), b"".join(i.to_bytes(4, "little") for i in ids),
                              model.decode(ids))))
    got = sorted(repr((r.doc_id, r.n_tokens, bytes(r.ids), r.text)) for r in found.collect())
    assert got == sorted(expected)
    assert decode_pieces(encode_pieces(empty)).count() == 0


def test_token_files_round_trip_in_order(spark, docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    folder = work_path(spark, "test_files", hashlib.md5(os.urandom(8)).hexdigest())
    write_token_files(docs, f"{folder}/some")
    rows = sorted(read_token_files(spark, f"{folder}/some").collect(), key=lambda r: r.start)
    expected = sorted(repr((r.doc_id, b"".join(i.to_bytes(4, "little") for i in [
        *tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]))) for r in docs.collect())
    assert sorted(repr((r.doc_id, bytes(r.ids))) for r in rows) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert [r.start for r in rows] == [sum(len(x.ids) // 4 for x in rows[:k]) for k in range(len(rows))]
    write_token_files(empty, f"{folder}/none")
    assert read_token_files(spark, f"{folder}/none").count() == 0


def test_token_counts_equal_an_exhaustive_search(docs, empty):
    trie = word_trie(None)

    def best(word):  # all segmentations, by the last piece
        ways = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(ways[end - 1][0] + size * trie.byte_score, ways[end - 1][1] - size)]
            options += [(ways[a][0] + trie.scores[word[a:end]], ways[a][1] - 1)
                        for a in range(end) if word[a:end] in trie.scores]
            ways.append(max(options))
        return -ways[-1][1]

    counts = {}
    expected = []
    for doc_id, text, _ in docs.collect():
        words = (text or "").split()
        for w in set(words):
            counts.setdefault(w, best("▁" + w))
        expected.append(repr((doc_id, len(words), sum(counts[w] for w in words))))
    assert plain_rows(count_tokens(docs), "doc_id", "n_words", "n_tokens") == sorted(expected)
    assert count_tokens(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    base = prose(77, 400).split()
    for k in range(150):  # near copies that link in chains
        base[(k * 37) % 400] = f"new{k}"
        rows.append((1000 + k, " ".join(base)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string")

    def plain_print(text):
        lowered = re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())
        words = re.findall(rb"[^\x20\x09-\x0d]+", lowered)
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42)
                  for i in range(max(1, len(words) - 3))]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = [plain_print(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None),
                    default=None) for g in set(group)}
    expected = sorted(repr((rows[i][0], f"{prints[i]:016x}", names[group[i]])) for i in range(len(rows)))
    assert plain_rows(near_duplicate_groups(table), "doc_id", "fingerprint", "component_id") == expected
    assert near_duplicate_groups(empty).count() == 0


def test_large_groups_are_searched_in_blocks(spark, monkeypatch):
    from fdscope.llm import near_duplicates
    values = [(1 << 40) + sum(1 << b for b in random.Random(k).sample(range(12), 3)) for k in range(300)]
    table = spark.createDataFrame([(v,) for v in set(values)], "fingerprint bigint")

    def roots():
        links = near_duplicates.link_fingerprints(table, 4)
        return plain_rows(near_duplicates.connected_components(links), "node", "root")

    whole = roots()
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    assert roots() == whole and len(whole) == len(set(values)) - 1


def test_benchmark_passages_are_found_with_small_edits(spark, docs, empty):
    items = [(1, prose(501, 40)), (2, prose(502, 25)), (3, None), (4, ""), (5, "two words")]
    edited = prose(501, 40).split()
    edited[1] = "changed"
    texts = [(1, f"{prose(1, 300)} {prose(501, 40).upper()} {prose(2, 90)}"), (2, " ".join(edited)),
             (3, prose(3, 500)), (4, prose(502, 25)), (4, prose(502, 25)), (5, " ".join(prose(501, 40).split()[:20])),
             (6, "say two words, then more"), (7, None), (None, prose(502, 25))]
    table = spark.createDataFrame(texts, "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = find_benchmark_passages(table, benchmark)
    assert plain_rows(found, "doc_id", "item_id") == sorted(map(repr, [
        (1, 1), (2, 1), (4, 2), (4, 2), (6, 5), (None, 2)]))
    place = found.where("doc_id = 1").first()
    assert (place.n_words, place.similarity) == (len(re.findall(r"\w+", items[0][1])), 1.0)
    assert find_benchmark_passages(empty, benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_one_word_items_match_only_whole_documents(spark):
    table = spark.createDataFrame([(1, "Paris"), (2, "We saw Paris in spring")], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, "Paris.")], "item_id bigint, text string")
    assert plain_rows(find_benchmark_passages(table, benchmark), "doc_id", "item_id") == [repr((1, 7))]


def test_items_keep_their_ids_across_blocks(monkeypatch):
    monkeypatch.setattr(shared, "BLOCK_BYTES", 500)
    texts = [prose(600 + i, 20) for i in range(30)]
    index = ItemIndex([(f"item {i}", t) for i, t in enumerate(texts)], 5, 23)
    found = [(row, item) for row, item, *_ in index.search(pa.array(texts), 0.99)]
    assert found == [(i, f"item {i}") for i in range(30)]


@pytest.mark.parametrize("score, column, folds, held", [
    (score_quality, "quality", 5, 0), (score_toxicity, "toxic", 3, 1)])
def test_classifiers_separate_held_out_texts(spark, docs, empty, score, column, folds, held):
    """Label 1 marks good documents for one, and texts with made-up insults for the other."""
    rows = []
    for i in range(600):
        marked = i % 5 == 0
        text = prose(i, 60)
        if column == "quality":
            rows.append((i, text if not marked else text.upper().replace(" ", "!! "), int(not marked)))
        else:
            rows.append((i, text + " you grumblefoot" * marked, int(marked)))
    table = spark.createDataFrame(rows, f"doc_id bigint, text string, {column} int")
    out = score(table.select("doc_id", "text"), table).join(table, "doc_id").collect()
    assert len(out) == 600 and all(0 <= r.score <= 1 for r in out)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == held) for r in out)
    tested = [r for r in out if r.held_out]
    assert sum(r.predicted == r[column] for r in tested) >= 0.97 * len(tested)
    # irregular texts are scored too, no labels teach nothing, and an empty table stays empty
    assert score(docs, table).where("score is null").count() == 0
    assert score(docs, table).count() == docs.count()
    verdicts = {r.predicted for r in score(docs, table.limit(0)).collect()}
    assert verdicts == {int(column == "quality")}
    assert score(empty, table).count() == 0


def test_pipeline_filters_and_encodes(spark):
    import corpus_pipeline
    base = work_path(spark, "test_corpus", hashlib.md5(os.urandom(8)).hexdigest())
    item = prose(900, 30)
    rows = [(i, prose(i, 80), "en", "s", 1) for i in range(300)]
    rows += [(300 + i, prose(i, 80).upper().replace(" ", "!! "), "en", "s", 1) for i in range(60)]
    rows += [(400 + i, prose(i + 400, 80) + " grumblefoot", "en", "s", 1) for i in range(60)]
    rows += [(500, prose(7, 80), "en", "s", 1), (501, prose(501, 60) + " " + item, "en", "s", 1)]
    labels = [(i, int(not 300 <= i < 400), int(400 <= i < 500)) for i, *_ in rows if i < 500]
    for name, data, schema in (
            ("documents", rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
            ("labels", labels, "doc_id bigint, quality int, toxic int"),
            ("benchmark", [(1, item), (2, "river"), (3, "of the")], "item_id bigint, text string")):
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    kept = corpus_pipeline.run(spark, base)
    assert {r.doc_id for r in kept.select(F.col("doc_id")).collect()} == set(range(300))


def test_large_groups_meet_their_summary_in_parts(spark):
    rows = spark.range(3_000).selectExpr("if(id < 2500, 0, id) as key", "nullif(id % 1000, 7) as value")
    groups = rows.groupBy("key").agg(F.count("*").alias("size"), parts_used("value").alias("parts"))
    joined = join_in_parts(rows, groups, "key", "value")
    assert joined.columns == ["key", "value", "size"]
    plain = rows.join(groups.drop("parts"), "key")
    assert plain_rows(joined, "key", "value", "size") == plain_rows(plain, "key", "value", "size")
    assert groups.where("key = 0").select(F.bit_count("parts")).first()[0] == 64
