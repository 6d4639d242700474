"""Token counts under a unigram vocabulary, by dynamic programming over a trie of words.

The best segmentation of a word needs the best scores of all its beginnings.  Words share their
beginnings, so the distinct words of the texts go into a trie whose nodes hold the forward score
and the number of tokens of the beginning they stand for: each is computed once, and a word's
count is stored at its last node.  The trie lives in the Python worker and starts again at
``TRIE_NODES`` nodes, and a very long word, such as encoded data, leaves only its first letters
there.  That bounds memory and changes no count.
"""

from __future__ import annotations

import os
from array import array
from collections import deque
from functools import lru_cache
from math import log

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIE_NODES = 1_500_000
SHARED_LETTERS = 1_000  # letters of a word that go into the trie; longer words rarely share more
UNKNOWN_PENALTY = 10.0  # how far a character without a piece scores below the worst piece
MARKER = "▁"


class WordTrie(dict):
    """Token counts by word; a word that is missing is inserted in the trie and counted.

    A unigram vocabulary is scored by its own log probabilities.  Vocabularies that only rank
    their pieces, by whole numbers, are scored by Zipf's law on the rank.  Ties go to fewer
    tokens.  A character without a piece is spelt in bytes, or one token where there are none.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = range(model.get_piece_size())
        ids = [i for i in pieces if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids.sort(key=lambda i: (-model.get_score(i), i))
        scores = [model.get_score(i) for i in ids]
        if all(score == int(score) for score in scores):
            total = log(len(ids)) + 0.5772
            scores = [-log(rank) - log(total) for rank in range(1, len(ids) + 1)]
            self.byte_score, self.letter_score = -2 * log(len(ids)), 0.0
        else:
            self.byte_score, self.letter_score = 0.0, scores[-1] - UNKNOWN_PENALTY
        self.scores = {model.id_to_piece(i): score for i, score in zip(ids, scores)}
        self.endings = {p[k:] for p in self.scores for k in range(len(p))}
        self.longest = max(map(len, self.scores))
        self.spelt_in_bytes = any(map(model.is_byte, pieces))
        self.start_again()

    def start_again(self) -> None:
        self.clear()
        self.next: dict[int, int] = {}  # node and character, as one number -> node
        self.best, self.tokens = array("d", [0.0]), array("l", [0])  # forward score, its tokens

    def __missing__(self, word: str) -> int:
        if len(self.best) > TRIE_NODES:
            self.start_again()
        found = self._insert(MARKER + word)
        if len(word) <= SHARED_LETTERS:
            self[word] = found
        return found

    def _insert(self, word: str) -> int:
        """The word's tokens.  Past ``SHARED_LETTERS`` only the latest scores are kept, not nodes."""
        node, following, best, tokens = 0, self.next, self.best, self.tokens
        before = deque([(0.0, 0)], self.longest)  # score and tokens of the latest beginnings
        for end, letter in enumerate(word, 1):
            if end > SHARED_LETTERS:
                before.append(self._forward(word, end, before))
                continue
            edge = node << 21 | ord(letter)
            node = following.get(edge, 0)
            if not node:
                node = following[edge] = len(best)
                score, count = self._forward(word, end, before)
                best.append(score)
                tokens.append(count)
            before.append((best[node], tokens[node]))
        return before[-1][1]

    def _forward(self, word: str, end: int, before: deque) -> tuple[float, int]:
        """Score and tokens of the best way to write ``word[:end]``, from those of its beginnings."""
        size = len(word[end - 1].encode())
        score, count = before[-1]
        score += size * self.byte_score + self.letter_score
        count += size if self.spelt_in_bytes else 1
        for length in range(1, min(end, self.longest) + 1):
            piece = word[end - length:end]
            if piece not in self.endings:
                break
            if piece in self.scores:
                through, fewer = before[-length]
                through += self.scores[piece]
                if through > score or through == score and fewer < count - 1:
                    score, count = through, fewer + 1
        return score, count


@lru_cache(maxsize=2)
def word_trie(model_file: str | None) -> WordTrie:
    """The worker's trie for a vocabulary; by default the 32k pieces in ``TOKENIZER_DIR``."""
    return WordTrie(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def count_tokens(docs: DataFrame, model_file: str | None = None, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every text.

    Words are what white space separates.  NULL, empty and blank texts have no tokens.  Every
    input row gives one output row.  ``model_file`` must be readable by every executor.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def count(batches):
        trie = word_trie(model_file)
        for batch in batches:
            words = [(t.as_py() or "").split() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, words), pa.int64()),
                 pa.array([sum(map(trie.__getitem__, w)) for w in words], pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")
