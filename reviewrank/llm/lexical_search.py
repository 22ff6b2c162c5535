"""Ranked lexical search: the best documents for each item of a query set, exactly.

A document's score for an item is a product of two vectors over terms: how much each term
of the item weighs, and how prominent it is in the document. Both sides form a tree. A node
holds the largest value of each coordinate below it, so the product of two nodes bounds
every score between their rows. Where the bound is below the weakest of the best scores
that the node's items have so far, the whole pair of nodes is passed over.

Texts are read once: of each document only the terms that some item may have are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reviewrank.llm.texts import bit_map, map_texts, mapped
from reviewrank.session import materialize

#: A run of letters, digits and characters beyond ASCII, over UTF-8 bytes in lower case.
_TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Rows below a node, and nodes below the next one.
WIDTH = 16
#: Terms of the items that are searched for in one pass, and cells of the largest table that a task builds.
PASS_TERMS, CELLS = 50_000, 4_000_000
#: Terms whose hashes a task remembers.
REMEMBERED = 1_000_000
# Hits of an item are merged in this many groups first, so no task receives those of all others.
_MERGE_GROUPS = 16


class _Hashes(dict):
    """Hashes of terms as signed numbers; ``None`` for terms outside a bit map."""

    def __init__(self, bits: bytes | None):
        super().__init__()
        self._bits = None if bits is None else np.frombuffer(bits, np.uint8)

    def __missing__(self, term: bytes) -> int | None:
        value = np.uint64(xxh64_intdigest(term))
        found = int(value.view(np.int64)) if self._bits is None or mapped(self._bits, value) else None
        if len(self) >= REMEMBERED:
            self.clear()
        self[term] = found
        return found


def count_terms(rows: DataFrame, key: str, wanted=None) -> DataFrame:
    """The terms of every whole text: ``key``, ``size`` (terms with repeats), ``terms`` (hashes) and ``counts``.

    With ``wanted``, a broadcast bit map of hashes, other terms count for ``size`` only.
    """

    def start():
        hashes = _Hashes(wanted and wanted.value)

        def run(texts):
            sizes, ends, terms, counts = [], [0], [], []
            for text in texts:
                words = _TERM.findall(text.lower()) if text else []
                found = Counter(words)
                for h, n in zip(map(hashes.__getitem__, found), found.values()):
                    if h is not None:
                        terms.append(h)
                        counts.append(n)
                sizes.append(len(words))
                ends.append(len(terms))
            lists = lambda values: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int64()))
            return {"size": pa.array(sizes, pa.int64()), "terms": lists(terms), "counts": lists(counts)}

        return run

    raw = rows.select(key, F.col("text").cast("binary").alias("text"))
    return map_texts(raw, start, "size bigint, terms array<bigint>, counts array<bigint>", key)


@dataclass
class Items:
    """A part of the query set: its terms in order with their weights, and each item's places among them."""

    ids: list
    terms: np.ndarray
    weights: np.ndarray
    columns: list[np.ndarray]


def _parts(items: DataFrame, most: int) -> Iterator[Items]:
    """Items with their terms and weights, as many at a time as have ``most`` terms, one at least."""

    def part(rows: list) -> Items:
        terms, first, places = np.unique(np.concatenate([r.terms for r in rows]), return_index=True, return_inverse=True)
        weights = np.concatenate([r.weights for r in rows])[first]
        ends = np.cumsum([len(r.terms) for r in rows])
        return Items([r.item_id for r in rows], terms, weights, np.split(places, ends[:-1]))

    rows, held = [], 0
    for row in items.toLocalIterator():
        if rows and held + len(row.terms) > most:
            yield part(rows)
            rows, held = [], 0
        rows.append(row)
        held += len(row.terms)
    if rows:
        yield part(rows)


def _maxima(table: np.ndarray) -> np.ndarray:
    """The largest value of each column over every ``WIDTH`` rows."""
    return np.maximum.reduceat(table, np.arange(0, len(table), WIDTH), axis=0)


class DualTree:
    """The ``k`` best documents of each item over all documents that are offered."""

    def __init__(self, items: Items, k: int):
        self.items, self.k = items, k
        # Items that share their weightiest term stand together.
        heaviest = [c[items.weights[c].argmax()] for c in items.columns]
        self.order = np.argsort(heaviest, kind="stable")
        # Sums of up to 2^53 are exact in floating point, which multiplies faster.
        self.kind = np.float64 if int(items.weights.sum()) * 10**6 < 2**53 else np.int64
        n, groups = len(items.ids), range(0, len(items.ids), WIDTH)
        self.groups: list[tuple[np.ndarray, np.ndarray]] = []
        nodes = np.zeros((len(groups), len(items.terms)), self.kind)
        for g, at in enumerate(groups):
            members = [items.columns[i] for i in self.order[at : at + WIDTH]]
            columns = np.unique(np.concatenate(members))
            rows = np.zeros((len(members), len(columns)), self.kind)
            for row, c in zip(rows, members):
                row[np.searchsorted(columns, c)] = items.weights[c]
            nodes[g, columns] = rows.max(0)
            self.groups.append((columns, rows))
        self.nodes, self.upper = nodes, _maxima(nodes)
        self.scores = np.zeros((n, k), np.int64)
        self.docs = np.full((n, k), np.iinfo(np.int64).max)

    def _weakest(self) -> np.ndarray:
        """The score that a document must reach to matter to any item of a group."""
        return np.maximum(np.minimum.reduceat(self.scores[:, -1], np.arange(0, len(self.scores), WIDTH)), 1)

    def _offer(self, group: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Merge documents into the best of a group's items; equal scores go by id."""
        rows = slice(group * WIDTH, group * WIDTH + scores.shape[1])
        near = (scores >= np.maximum(self.scores[rows, -1], 1)).any(1)
        if near.any():
            found = scores[near].T.astype(np.int64)
            scores = np.hstack([self.scores[rows], found])
            ids = np.hstack([self.docs[rows], np.broadcast_to(docs[near], found.shape)])
            best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
            self.scores[rows], self.docs[rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)

    def search(self, docs: np.ndarray, owner: np.ndarray, column: np.ndarray, value: np.ndarray) -> None:
        """Offer documents, given as the coordinates that are not zero: row, column and value."""
        weight = value * self.items.weights[column]
        leading = np.zeros(len(docs), np.int64)
        by_weight = np.argsort(weight, kind="stable")
        leading[owner[by_weight]] = column[by_weight]
        order = np.argsort(leading, kind="stable")
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        docs, row = docs[order], place[owner]
        by_row = np.argsort(row, kind="stable")
        row, column, value = row[by_row], column[by_row], value[by_row]

        nodes = np.zeros((-(-len(docs) // WIDTH), len(self.items.terms)), self.kind)
        np.maximum.at(nodes, (row // WIDTH, column), value)
        # Both trees are descended together, from the upper nodes to the groups of rows.
        reach = _maxima(nodes) @ self.upper.T
        least = np.minimum.reduceat(self._weakest(), np.arange(0, len(self.groups), WIDTH))
        open_pairs = np.repeat(np.repeat(reach >= least, WIDTH, 0)[: len(nodes)], WIDTH, 1)[:, : len(self.groups)]
        rows, groups = np.flatnonzero(open_pairs.any(1)), np.flatnonzero(open_pairs.any(0))
        bounds = np.zeros(open_pairs.shape, self.kind)
        bounds[np.ix_(rows, groups)] = nodes[rows] @ self.nodes[groups].T
        bounds[~open_pairs] = 0
        starts = np.searchsorted(row, np.arange(len(nodes) + 1) * WIDTH)
        for g in groups:
            columns, weights = self.groups[g]
            # The most promising documents come first, in growing batches, and raise the bar for the rest.
            left, take = np.argsort(-bounds[:, g], kind="stable"), 4
            while len(left := left[bounds[left, g] >= self._weakest()[g]]):
                batch, left = np.sort(left[:take]), left[take:]
                take *= 2
                cells = np.concatenate([np.arange(starts[b], starts[b + 1]) for b in batch])
                members = np.concatenate([np.arange(b * WIDTH, min((b + 1) * WIDTH, len(docs))) for b in batch])
                at = np.minimum(np.searchsorted(columns, column[cells]), len(columns) - 1)
                cells, at = cells[inside := columns[at] == column[cells]], at[inside]
                table = np.zeros((len(members), len(columns)), self.kind)
                table[np.searchsorted(members, row[cells]), at] = value[cells]
                self._offer(g, docs[members], table @ weights.T)

    def best(self) -> pa.RecordBatch:
        """The best documents so far: ``item`` (its number), ``doc_id`` and ``score``."""
        item, rank = np.nonzero(self.scores > 0)
        columns = (self.order[item], self.docs[item, rank], self.scores[item, rank])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])


def _search(index: DataFrame, items: Items, documents: int, length: int, k: int) -> DataFrame:
    """The best documents of each task for each item: ``item``, ``doc_id`` and ``score``."""
    shared = index.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, terms = DualTree(shared.value, k), shared.value.terms
        block = WIDTH * max(1, min(256, CELLS // len(terms)))
        for whole in batches:
            for batch in (whole.slice(at, block) for at in range(0, whole.num_rows, block)):
                term, count = (batch[c].flatten().to_numpy() for c in ("terms", "counts"))
                owner = np.repeat(np.arange(batch.num_rows), batch["terms"].value_lengths().to_numpy())
                column = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
                wanted = terms[column] == term
                owner, column, count = owner[wanted], column[wanted], count[wanted]
                # Plain integers, as these products may pass 64 bits.
                mass = np.array([10 + 90 * n * documents // length for n in batch["size"].to_pylist()], np.int64)
                tree.search(batch["doc_id"].to_numpy(), owner, column, 10**9 * count // (1000 * count + 8 * mass[owner]))
        yield tree.best()

    return index.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id``, a long, and ``text``; ``items`` has ``item_id`` and ``text``. A term is
    a run of letters, digits and characters beyond ASCII, with A to Z in lower case. It weighs
    ``floor(1000 ln((2N + 2) / (2 df + 1)))``, with N documents that have terms and df that hold
    it. A document in which it occurs tf times adds that weight times
    ``1000000000 tf div (1000 tf + 8 m)``, where m grows from 10 with its length, by 90 for
    each mean length. Equal scores go by ``doc_id``. Items with more than ``pass_terms`` terms
    in all are searched for in several passes.

    Null and empty texts have no terms. Rows without an id are left out. Rows that repeat a
    ``doc_id`` are documents of their own; those that repeat an ``item_id`` are one item.
    """
    spark = docs.sparkSession
    asked = count_terms(items.where("item_id is not null"), "item_id").select("item_id", F.explode("terms").alias("term"))
    asked = materialize(asked.distinct())
    wanted = spark.sparkContext.broadcast(bit_map(asked.select("term")))
    index = materialize(count_terms(docs.where("doc_id is not null"), "doc_id", wanted))
    total = index.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("length")).first()

    held = index.select(F.explode("terms").alias("term")).groupBy("term").count()
    weight = F.floor(1000 * F.log(F.lit(2.0 * total.documents + 2) / (2 * F.col("count") + 1)))
    weights = held.join(asked.select("term").distinct(), "term").select("term", weight.alias("weight"))
    vectors = asked.join(weights, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("v"))
    vectors = materialize(vectors.select("item_id", F.col("v.term").alias("terms"), F.col("v.weight").alias("weights")))

    kind = dict(items.dtypes)["item_id"]
    hits = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    for part in _parts(vectors, pass_terms):
        numbers = spark.createDataFrame(list(enumerate(part.ids)), f"item bigint, item_id {kind}")
        hits = hits.unionByName(_search(index, part, total.documents, total.length, k).join(numbers, "item").drop("item"))
    best = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    hits = hits.withColumn("_group", F.pmod(F.hash("doc_id"), F.lit(_MERGE_GROUPS)))
    hits = hits.withColumn("rank", best("item_id", "_group")).where(F.col("rank") <= k)
    return hits.withColumn("rank", best("item_id")).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
