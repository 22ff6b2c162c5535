"""Token counts of texts without their ids, from a table of words' lengths in two tiers.

Byte-level BPE never merges across words, so a text has as many tokens as its words have
together. Few words make up most texts. Sketches of bounded size find these words over the
whole corpus, and their lengths go to every task in one small table. Other words are encoded
where they are met, and each worker remembers them. No word is shuffled, only the sketches.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewrank.llm.bpe import WORD
from reviewrank.llm.texts import map_texts

#: Words in the table that every task gets, and those that a sketch follows.
FREQUENT, TRACKED = 20_000, 50_000
#: Other words that a worker remembers before it starts afresh, and the longest word in either tier.
REMEMBERED, LONGEST = 500_000, 64
#: Sketches that are merged first, so that no task merges those of all others.
_GROUPS = 256

#: ``WORD`` in the dialect of Spark's functions.
_SPARK_WORD = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{IsWhite_Space}\p{L}\p{N}]+"
    r"|\p{IsWhite_Space}+(?!\P{IsWhite_Space})|\p{IsWhite_Space}+"
)


class WordLengths(dict):
    """Numbers of tokens by word. Words outside the table are encoded when they are first met."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._met: dict[str, int] = {}
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        #: Strings that the tokenizer turns into one token each, wherever they stand.
        self.added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None

    def encoded(self, word: str) -> int:
        return len(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> int:
        length = self._met.get(word)
        if length is None:
            length = self.encoded(word)
            if len(word) <= LONGEST:
                if len(self._met) >= REMEMBERED:
                    self._met.clear()
                self._met[word] = length
        return length

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        pieces = self.added.split(text) if self.added else [text]
        return len(pieces) - 1 + sum(sum(map(self.__getitem__, WORD.findall(p))) for p in pieces)


@lru_cache(maxsize=1)
def _lengths(vocabulary: str) -> WordLengths:
    """A worker's table, which it keeps for its next tasks."""
    return WordLengths(vocabulary)


def frequent_words(docs: DataFrame, count: int = FREQUENT) -> list[str]:
    """About the ``count`` most frequent words of all texts, from sketches of bounded size."""
    words = docs.select(
        F.pmod(F.spark_partition_id(), F.lit(_GROUPS)).alias("group"),
        F.explode(F.regexp_extract_all("text", F.lit(_SPARK_WORD), F.lit(0))).alias("word"),
    )
    sketches = words.where(F.length("word") <= LONGEST).groupBy("group").agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    # With a group, no words give no row instead of an empty sketch, which cannot be read.
    merged = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    return [t.item for row in merged.select(F.expr(f"approx_top_k_estimate(sketch, {count})")).collect() for t in row[0]]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """The size of every whole text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``).

    ``vocabulary`` is the path of a byte-level BPE file in the format of the tokenizers
    library, which every worker can read. The counts are those of that library without
    tokens at the start or end; strings of added tokens count as these tokens. A null text is
    empty and has no tokens. Every row of ``docs`` is counted, also repeated ones and those
    without a ``doc_id``.
    """
    table = WordLengths(vocabulary)
    frequent = docs.sparkSession.sparkContext.broadcast({w: table.encoded(w) for w in frequent_words(docs)})

    def start():
        lengths = _lengths(vocabulary)
        lengths.clear()
        lengths.update(frequent.value)

        def run(texts):
            tokens = [lengths.count(t) if t else 0 for t in texts]
            return {
                "n_bytes": pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64()),
                "n_tokens": pa.array(tokens, pa.int64()),
                "over_limit": pa.array([n > limit for n in tokens], pa.bool_()),
            }

        return run

    return map_texts(docs, start, "n_bytes bigint, n_tokens bigint, over_limit boolean")
