"""Removal of byte strings that occur in an earlier document.

A string of ``size`` bytes that occurs twice has the same smallest hash of its short
substrings both times, so both occurrences meet under that hash (an anchor). Around every
anchor lies a context that holds all strings with this anchor. Contexts that are equal as
a whole are counted once, however many documents share them. Different contexts with one
anchor are compared string by string: their suffixes are sorted by external induction,
and neighbours with a common prefix of ``size`` bytes are copies. An anchor with more
contexts than one task should hold is crowded: its strings are grouped by Spark instead,
with the smallest document of each string found before the shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm import induced_sort
from reviewrank.llm.linking import whole_buckets
from reviewrank.session import checkpoint_dir

#: Length of the substrings whose hashes choose the anchors, and bytes of text hashed at once.
GRAM, PIECE = 20, 2_000_000
#: Bytes of contexts that are sorted together. Sorting takes about 45 times as much memory.
SHARD = 12_000_000
#: Different contexts from which an anchor is crowded.
CROWD = 20_000

_BASE = 0x9E3779B97F4A7C15
_ANCHOR = ["doc_id", "at", "anchor", "context", "copied"]


def _rolling(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` values in a row, by doubling."""
    total, have = None, 0
    step, width = values, 1
    while size:
        if size & 1:
            if total is None:
                total, have = step, width
            else:
                n = min(len(total), len(step) - have)
                total = total[:n] * np.uint64(pow(_BASE, width, 2**64)) + step[have : have + n]
                have += width
        size >>= 1
        if size:
            step = step[: len(step) - width] * np.uint64(pow(_BASE, width, 2**64)) + step[width:]
            width *= 2
    return total


def _extreme(values: np.ndarray, size: int, of: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every ``size`` values in a row, by doubling."""
    width = 1
    while 2 * width <= size:
        values, width = of(values[: len(values) - width], values[width:]), 2 * width
    rest = size - width
    return of(values[: len(values) - rest], values[rest:]) if rest else values


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def anchors(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all texts: number of the text, place of the anchor, its hash and its context's hash."""
    span = size - GRAM + 1
    gap = size
    lengths = np.array([len(t) for t in texts])
    joined = (b"\0" * gap).join([b"", *texts, b""])
    starts = gap + np.concatenate([[0], np.cumsum(lengths[:-1] + gap)])
    values = np.frombuffer(joined, np.uint8).astype(np.uint64)
    inside = np.zeros(len(values) + 1, np.int8)
    # Zero stands for the outside of a text, so that cut contexts differ from whole ones.
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + lengths, -1)
    values += np.cumsum(inside[:-1], dtype=np.int8).astype(np.uint64)
    grams = _mixed(_rolling(values, GRAM)) | np.uint64(1)
    least = _extreme(grams, span, np.minimum)
    # Only windows inside a text choose an anchor.
    end = np.repeat(starts + lengths, lengths + gap)
    end = np.concatenate([np.zeros(gap, end.dtype), end])[: len(least)]
    least[np.arange(len(least)) + size > end] = 0
    most = _extreme(np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)]), span, np.maximum)
    at = np.flatnonzero(most[: len(grams)] == grams)
    contexts = _mixed(_rolling(values, 2 * size - GRAM) + np.uint64(7))
    owner = np.searchsorted(starts, at, "right") - 1
    return owner, at - starts[owner], grams[at], contexts[at - (size - GRAM)]


def _anchor_rows(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(ids: list, texts: list[bytes]) -> pa.RecordBatch:
            owner, at, anchor, context = anchors(texts, size)
            doc = np.array(ids)[owner]
            # Copies within this task are settled here, and go on to any task instead of the anchor's.
            order = np.argsort(both := _mixed(anchor) ^ context)
            starts = np.flatnonzero(np.append(True, np.diff(both[order]) != 0)[: len(order)])
            least = np.minimum.reduceat(doc[order], starts) if len(order) else doc
            copied = np.zeros(len(doc), bool)
            copied[order] = doc[order] > np.repeat(least, np.diff(np.append(starts, len(order))))
            anchor = np.where(copied, _mixed(doc.view(np.uint64) + at.astype(np.uint64)), anchor)
            columns = (doc, at.astype(np.int32), anchor.view(np.int64), context.view(np.int64), copied)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_ANCHOR)

        for batch in batches:
            ids, texts, held = [], [], 0
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if len(text) >= size:
                    ids.append(key)
                    texts.append(text)
                    held += len(text)
                if held > PIECE:
                    yield rows(ids, texts)
                    ids, texts, held = [], [], 0
            if texts:
                yield rows(ids, texts)

    return docs.mapInArrow(run, "doc_id bigint, at int, anchor bigint, context bigint, copied boolean")


def _shared_anchors(found: DataFrame, crowd: int) -> DataFrame:
    """Anchors to act on: ``doc_id``, ``at``, ``anchor``, ``copied`` and ``crowded``.

    ``copied`` rows have a context that an earlier document holds as a whole. The others
    come from the first document with their context, where other contexts have the anchor,
    and are ``crowded`` where more than ``crowd`` do.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copied: list[pa.RecordBatch] = []

        def firsts() -> Iterator[pa.RecordBatch]:
            """Pass on the rows of the first document with each context, and set the copies aside."""
            last: tuple | None = None
            for batch in batches:
                copied.append(batch.filter(batch["copied"]))
                batch = batch.filter(pa.compute.invert(batch["copied"]))
                if not batch.num_rows:
                    continue
                doc, _, anchor, context, _ = (batch[n].to_numpy(zero_copy_only=False) for n in _ANCHOR)
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (context[1:] != context[:-1]))
                owner = doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]
                if last and (anchor[0], context[0]) == last[:2]:
                    owner[np.cumsum(new) == 1] = last[2]
                last = (anchor[-1], context[-1], owner[-1])
                copied.append(batch.filter(pa.array(doc != owner)))
                yield batch.filter(pa.array(doc == owner))

        def out(t: pa.Table | pa.RecordBatch, copied: bool, crowded: np.ndarray | None = None) -> pa.RecordBatch:
            flags = np.full(t.num_rows, copied), np.zeros(t.num_rows, bool) if crowded is None else crowded
            columns = [t[n].combine_chunks() if isinstance(t, pa.Table) else t[n] for n in _ANCHOR[:3]]
            return pa.RecordBatch.from_arrays([*columns, *map(pa.array, flags)], names=[*_ANCHOR[:3], "copied", "crowded"])

        for t, ends in whole_buckets(firsts(), ["anchor"]):
            doc, context = t["doc_id"].to_numpy(), t["context"].to_numpy()
            bounds = np.unique(np.append(0, ends))
            starts = bounds[:-1]
            several = np.minimum.reduceat(context, starts) != np.maximum.reduceat(context, starts)
            several &= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
            sizes = np.diff(bounds)
            yield out(t.filter(pa.array(np.repeat(several, sizes))), False, np.repeat(sizes > crowd, sizes * several))
            yield from (out(b, True) for b in copied)
            copied.clear()
        yield from (out(b, True) for b in copied)

    dealt = found.repartition("anchor").sortWithinPartitions("anchor", "context", "doc_id")
    return dealt.mapInArrow(run, "doc_id bigint, at int, anchor bigint, copied boolean, crowded boolean")


def copied_strings(contexts: list[bytes], docs: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
    """Parts of ``contexts`` made of strings that a context of a smaller document holds: number, start, end."""
    text = np.frombuffer(b"\xff".join([*contexts, b"\xff" * size]), np.uint8)
    lengths = np.array([len(c) for c in contexts])
    starts = np.concatenate([[0], np.cumsum(lengths[:-1] + 1)])
    owner = np.repeat(np.arange(len(contexts)), lengths + 1)
    whole = np.zeros(len(text), bool)
    whole[: len(owner)] = np.arange(len(owner)) + size <= (starts + lengths)[owner]
    covered = np.zeros(len(text), bool)
    columns = np.arange(size)
    kept, first = np.empty(0, np.int64), None

    def settle(run: np.ndarray) -> np.ndarray:
        """Mark the copies among sorted strings; the last group may go on and is returned."""
        same = np.empty(len(run), bool)
        same[0] = False
        for a in range(1, len(run), 200_000):
            rows = run[a - 1 : a + 200_000]
            window = text[rows[:, None] + columns]
            same[a : a + 200_000] = (window[1:] == window[:-1]).all(1)
        groups = np.flatnonzero(~same)
        least = np.minimum.reduceat(docs[owner[run]], groups)
        covered[run] = docs[owner[run]] > np.repeat(least, np.diff(np.append(groups, len(run))))
        return run[groups[-1] :]

    held: list[np.ndarray] = []
    for part in induced_sort.sorted_suffixes(text):
        held.append(part[whole[part]])
        if sum(map(len, held)) > 1_000_000:
            held = [settle(np.concatenate(held))]
    if sum(map(len, held)):
        settle(np.concatenate(held))
    change = np.diff(np.concatenate([[0], covered.view(np.int8), [0]]))
    for a, b in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
        yield owner[a], a - starts[owner[a]], b - 1 + size - starts[owner[a]]


def _contexts(docs: DataFrame, found: DataFrame, size: int) -> DataFrame:
    """The bytes around each anchor in ``found``: ``doc_id``, ``anchor``, ``start`` and ``bytes``."""
    asked = found.groupBy("doc_id").agg(F.collect_list(F.struct("at", "anchor")).alias("anchors"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (key, a["anchor"], start := max(0, a["at"] - size + GRAM), text[start : a["at"] + size])
                for key, text, found in zip(*(c.to_pylist() for c in batch.columns))
                for a in found
            ]
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "anchor", "start", "bytes"])

    return docs.join(asked, "doc_id").mapInArrow(cut, "doc_id bigint, anchor bigint, start int, bytes binary")


def _grouped_parts(contexts: DataFrame, size: int) -> DataFrame:
    """Copied strings of crowded anchors: ``doc_id``, ``start`` and ``end``. No task holds all contexts of an anchor."""
    places = F.explode(F.sequence(F.lit(1), F.length("bytes") - size + 1))
    strings = contexts.where(F.length("bytes") >= size).select("doc_id", "start", "bytes", places.alias("place"))
    strings = strings.select(
        "doc_id",
        (F.col("start") + F.col("place") - 1).cast("long").alias("start"),
        F.substring("bytes", F.col("place"), F.lit(size)).alias("string"),
    )
    first = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = strings.join(first, "string").where("doc_id > first")
    return copies.select("doc_id", "start", (F.col("start") + size).alias("end"))


def _sorted_parts(contexts: DataFrame, size: int) -> DataFrame:
    """Compare different contexts with one anchor: ``doc_id``, ``start`` and ``end`` of copied parts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def shard() -> pa.RecordBatch:
            t = pa.concat_tables(held)
            held.clear()
            doc, start = t["doc_id"].to_numpy(), t["start"].to_numpy()
            found = np.array(list(copied_strings(t["bytes"].to_pylist(), doc, size)), np.int64).reshape(-1, 3)
            which = found[:, 0]
            columns = (doc[which], start[which] + found[:, 1], start[which] + found[:, 2])
            return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["doc_id", "start", "end"])

        for t, _ in whole_buckets(batches, ["anchor"]):
            held.append(t)
            if sum(x.nbytes for x in held) > SHARD:
                yield shard()
        if held:
            yield shard()

    dealt = contexts.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.mapInArrow(compare, "doc_id bigint, start bigint, end bigint")


def _merged(parts: list[dict]) -> tuple[list[int], list[int]]:
    """Starts and ends of the union of ``parts``; parts that touch become one."""
    starts, ends = [], []
    for p in sorted((p["start"], p["end"]) for p in parts):
        if starts and p[0] <= ends[-1]:
            ends[-1] = max(ends[-1], p[1])
        else:
            starts.append(p[0])
            ends.append(p[1])
    return starts, ends


def dedup_substrings(docs: DataFrame, size: int = 50, crowd: int = CROWD) -> DataFrame:
    """Remove every byte covered by a string of ``size`` bytes that a document with a smaller id holds.

    Returns per row of ``docs`` (``doc_id``, a long, and ``text``): ``doc_id``, ``kept`` (the
    remaining bytes in UTF-8, which a cut may leave invalid), ``n_bytes``, ``n_removed`` and
    ``n_spans`` (the removed runs). A null text is empty. Strings are judged on the input.
    Repetition inside one document removes nothing, and repeated rows with one id are one
    document. A row with a null ``doc_id`` is returned whole. ``crowd`` changes only how
    copies are found.
    """
    raw = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("bytes"))
    known = raw.where("doc_id is not null")
    spark, path = docs.sparkSession, f"{checkpoint_dir(docs.sparkSession)}/anchors-{uuid.uuid4()}"
    _shared_anchors(_anchor_rows(known, size), crowd).write.parquet(path)
    shared = spark.read.parquet(path)
    whole = shared.where("copied").select(
        "doc_id",
        F.greatest(F.lit(0), F.col("at") - (size - GRAM)).cast("long").alias("start"),
        (F.col("at") + size).cast("long").alias("end"),
    )
    parts = whole.unionByName(_sorted_parts(_contexts(known, shared.where("not copied and not crowded"), size), size))
    crowded = shared.where("crowded")
    if not crowded.isEmpty():
        parts = parts.unionByName(_grouped_parts(_contexts(known, crowded, size), size))
    removed = parts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("parts"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                starts, ends = _merged(found or [])
                ends = [min(e, len(text)) for e in ends]
                rest = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                kept.append(rest)
                counts.append((len(text), len(text) - len(rest), len(starts)))
            numbers = np.array(counts, np.int64).reshape(-1, 3)
            columns = [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(numbers[:, k]) for k in range(3))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return raw.join(removed, "doc_id", "left").mapInArrow(
        remove, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    )
