"""Byte-level BPE encoding and decoding with forced boundaries.

Some pairs of bytes occur inside no token of the vocabulary. No merge can cross such a
pair, so a word may be cut there and its fragments encoded on their own; the joined ids
are those of the whole word. Fragments repeat far more often than words, and each worker
remembers the words it has encoded.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from reviewrank.llm.texts import map_texts

#: The byte-level split into words: English contractions, letters, digits, other signs, white space.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: The same split for texts that hold no letters beyond these, which most do; it is faster.
_OTHERS = re.compile("[^\0-\x7fÀ-ÖØ-öø-ÿ]")
_SIMPLE = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\t-\r A-Za-zÀ-ÖØ-öø-ÿ0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)

#: Words that a worker remembers before it starts afresh, and the longest word it remembers.
REMEMBERED, LONGEST = 600_000, 64
_NO_MERGE = (1 << 60, 0)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A tokenizer read from a vocabulary file in JSON form, with byte-level BPE and added tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.ids = {raw(t): i for t, i in vocab.items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.ranks = {(self.ids[raw(a)], self.ids[raw(b)]): (r, self.ids[raw(a + b)]) for r, (a, b) in enumerate(merges)}
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.added.items()}
        self.singles = [self.ids.get(bytes([b]), -1) for b in range(256)]
        self.inner = {t[i : i + 2] for t in self.ids for i in range(len(t) - 1)}
        self.stops = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.words: dict[str, tuple[int, ...]] = {}

    def fragments(self, word: bytes) -> list[bytes]:
        """Cut ``word`` at every pair of bytes that no token holds."""
        cuts = [i + 1 for i in range(len(word) - 1) if word[i : i + 2] not in self.inner]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply merges by rank, leftmost first."""
        ids = [self.singles[b] for b in fragment]
        if len(ids) > 200:
            return self._merge_long(ids)
        rank = self.ranks.get
        pairs = [rank(p, _NO_MERGE) for p in zip(ids, ids[1:])]
        while pairs and (best := min(pairs)) is not _NO_MERGE:
            i = pairs.index(best)
            ids[i : i + 2] = [best[1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank((ids[i - 1], ids[i]), _NO_MERGE)
            if i < len(pairs):
                pairs[i] = rank((ids[i], ids[i + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same over a linked list with a queue, for fragments of any length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (j := after[i]) < len(ids) and (m := self.ranks.get((ids[i], ids[j]))):
                heapq.heappush(queue, (m[0], i, m[1], ids[i], ids[j]))

        for i in range(len(ids)):
            offer(i)
        while queue:
            _, i, merged, left, right = heapq.heappop(queue)
            if ids[i] != left or (j := after[i]) >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = merged, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def _word(self, word: str) -> tuple[int, ...]:
        ids = tuple(chain.from_iterable(map(self._merge, self.fragments(word.encode("utf-8")))))
        if len(word) <= LONGEST:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``. The strings of added tokens become those tokens."""
        out: list[int] = []
        at, known = 0, self.words.get
        for stop in [*(self.stops.finditer(text) if self.stops else ()), None]:
            piece = text[at : stop.start() if stop else len(text)]
            words = (WORD if _OTHERS.search(piece) else _SIMPLE).findall(piece)
            out.extend(chain.from_iterable([known(w) or self._word(w) for w in words]))
            if stop:
                out.append(self.added[stop[0]])
                at = stop.end()
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that are no valid UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load(path: str) -> ByteBpe:
    """The tokenizer of a vocabulary file. A worker keeps it, and the words it has met, for its next tasks."""
    return ByteBpe(path)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every whole text: ``doc_id``, ``n_tokens`` and ``ids``. A null text is empty.

    ``vocabulary`` is the path of the vocabulary file, which every worker can read.
    """

    def start():
        coder = load(vocabulary)

        def run(texts):
            ids = [coder.encode(t or "") for t in texts]
            return {"n_tokens": pa.array(map(len, ids), pa.int64()), "ids": pa.array(ids, pa.list_(pa.int32()))}

        return run

    return map_texts(docs, start, "n_tokens bigint, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode ``ids`` back to text: ``doc_id`` and ``text``. Null ids give an empty text."""

    def start():
        coder = load(vocabulary)
        return lambda rows: {"text": pa.array([coder.decode(ids or []) for ids in rows], pa.string())}

    return map_texts(encoded, start, "text string", text="ids")


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas)
    and ``decoded_sha256`` (of the decoded text in UTF-8). A null text is empty. Ids need
    not leave the task for this, so none are written.
    """
    sha = lambda data: hashlib.sha256(data).hexdigest()

    def start():
        coder = load(vocabulary)
        names = {i: str(i) for i in coder.bytes}

        def run(texts):
            count, ids_sha, text_sha = [], [], []
            for t in texts:
                ids = coder.encode(t or "")
                count.append(len(ids))
                ids_sha.append(sha(",".join(map(names.__getitem__, ids)).encode()))
                text_sha.append(sha(coder.decode(ids).encode("utf-8")))
            return {"n_tokens": count, "ids_sha256": ids_sha, "decoded_sha256": text_sha}

        return run

    return map_texts(docs, start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
