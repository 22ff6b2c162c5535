"""k-nearest-neighbour search of a vector table for a table of query vectors.

Both tables are packed into blocks: rows that hold thousands of vectors each. A
search is a join of query blocks with corpus blocks, and every joined pair is scored by
one matrix product. The exact search pairs all blocks; the clustered search pairs those
of one cluster. So no task holds more than a bounded share of the queries with their best
hits, however many queries or rows there are, and nothing passes through the driver.

Scores are pre-selected by inner products. The survivors' distances are computed again
as the sum of squared differences, accumulated left to right in double, so ties are
broken on exact values and then by the smaller id. Rows stored twice are both kept and
can fill two hits.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.functions.vectors import DIM
from reviewrank.session import materialize

#: Vectors of a block of queries: at 384 floats each, 3 MB. Blocks of the rows searched are larger, as the
#: first one tells how near a hit has to be. They take all rows that Spark hands to Python at once by default, which
#: leaves no small blocks over.
BLOCK_ROWS, CORPUS_BLOCK_ROWS = 2048, 10_000

# Rows that are brought together by group before they are packed: at 384 floats each, 50 MB.
_GATHERED_ROWS = 32_768

#: Queries that one task of an exact search answers at most. Each such share of them reads the corpus once.
TASK_QUERIES = 32_768


def _vector_matrix(column: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that are valid ``dim``-vectors, as a float64 matrix.

    Returns ``(row_positions, matrix)``. A row is valid when it is not null, has
    exactly ``dim`` elements and every element is a finite number.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    lengths = np.where(np.isnan(lengths.astype("float64")), -1, lengths).astype(np.int64)
    keep = lengths == dim
    if not keep.any():
        return np.empty(0, dtype=np.int64), np.empty((0, dim))
    positions = np.nonzero(keep)[0]
    picked = column.take(pa.array(positions)) if len(positions) < n else column
    values = picked.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = values.reshape(-1, dim)
    finite = np.isfinite(matrix).all(axis=1)
    if not finite.all():
        positions, matrix = positions[finite], matrix[finite]
    return positions, matrix


class _RunningTopK:
    """The k smallest ``(distance, id)`` pairs seen so far for each of ``nq`` queries."""

    def __init__(self, nq: int, k: int):
        self.nq, self.k = nq, k
        #: Distance of each query's k-th hit, infinite until it has so many. Hits farther away need not be offered.
        self.limit = np.full(nq, np.inf)
        self.parts = [(np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, object))]
        self.waiting = 0

    def offer(self, q: np.ndarray, dist: np.ndarray, ids: np.ndarray, carry: pa.Array, rows: np.ndarray) -> None:
        """Add hits; row ``rows[i]`` of ``carry`` belongs to hit ``i``."""
        near = dist <= self.limit[q]
        q, dist, ids, rows = q[near], dist[near], ids[near], rows[near]
        if not len(q):
            return
        wanted = np.flatnonzero(np.bincount(rows))
        values = np.empty(wanted[-1] + 1, dtype=object)
        values[wanted] = carry.take(pa.array(wanted)).to_pylist()
        self.parts.append((q, dist, ids, values[rows]))
        self.waiting += len(q)
        # Sorting a few hits with all held ones would cost more than a limit that lags behind.
        if 2 * self.waiting >= self.nq * self.k:
            self.found()

    def found(self) -> tuple[np.ndarray, ...]:
        """Queries, distances, ids and carried values of the hits, by query, distance and id."""
        q, dist, ids, carried = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((ids, dist, q))
        starts = np.searchsorted(q[order], np.arange(self.nq + 1))
        order = order[np.arange(len(order)) - starts[q[order]] < self.k]
        self.parts, self.waiting = [(q[order], dist[order], ids[order], carried[order])], 0
        full = np.flatnonzero(np.diff(starts) >= self.k)
        ends = np.cumsum(np.minimum(np.diff(starts), self.k)) - 1
        self.limit[full] = dist[order][ends[full]]
        return self.parts[0]


# Pairs whose exact distance is computed at once: bounds the difference matrix and keeps it in the cache.
_PAIR_CHUNK = 128


def _exact_distances(x: np.ndarray, qb: np.ndarray, r: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Sum of squared differences of ``x[r]`` and ``qb[c]``, accumulated left to right.

    Rows holding the same vector (copies of a review, identical texts) share one
    computation per query, so a wide tie costs one distance, not one per row.
    """
    back = None
    # Finding equal rows costs as much as a few distances for each row.
    if len(r) > 4 * len(x):
        whole = np.ascontiguousarray(x).view(np.dtype((np.void, x.itemsize * x.shape[1]))).reshape(-1)
        _, first, same = np.unique(whole, return_index=True, return_inverse=True)
        if len(first) < len(x):
            pairs, back = np.unique(first[same.reshape(-1)][r] * len(qb) + c, return_inverse=True)
            r, c = pairs // len(qb), pairs % len(qb)
    out = np.empty(len(r))
    for lo in range(0, len(r), _PAIR_CHUNK):
        diff = x[r[lo : lo + _PAIR_CHUNK]].astype(np.float64)
        diff -= qb[c[lo : lo + _PAIR_CHUNK]]
        diff *= diff
        # Accumulate left to right, as a sequential sum in double does, so equal
        # distances of different rows compare equal bit for bit. One column alone would be summed in another order.
        columns = np.ascontiguousarray(diff.T)
        out[lo : lo + _PAIR_CHUNK] = np.add.reduce(columns, axis=0) if len(diff) > 1 else np.cumsum(columns)[-1]
    return out if back is None else out[back.reshape(-1)]


class _Excluded:
    """The carried values that each query leaves out, given as one JSON array of strings for each query."""

    def __init__(self, lists: pa.Array):
        values = [json.loads(text or "[]") for text in lists.to_pylist()]
        encoded = pa.array(list(itertools.chain.from_iterable(values)), pa.string()).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()
        order = np.argsort(codes, kind="stable")
        self.values = encoded.dictionary
        #: The queries that leave out value ``i`` are ``queries[starts[i] : starts[i + 1]]``.
        self.queries = np.repeat(np.arange(len(values)), [len(v) for v in values])[order]
        self.starts = np.searchsorted(codes[order], np.arange(len(self.values) + 1))

    def pairs(self, carry: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Queries, ascending, and the rows that they leave out by their ``carry``."""
        encoded = carry.dictionary_encode()
        known = pc.index_in(encoded.dictionary, value_set=self.values).fill_null(-1).to_numpy()
        # Rows without a value have code -1, which picks the value added at the end.
        value = np.append(known, -1)[encoded.indices.fill_null(-1).to_numpy()]
        rows = np.flatnonzero(value >= 0)
        starts, ends = self.starts[value[rows]], self.starts[value[rows] + 1]
        counts = ends - starts
        q = self.queries[np.repeat(ends - np.cumsum(counts), counts) + np.arange(counts.sum())]
        order = np.argsort(q, kind="stable")
        return q[order], np.repeat(rows, counts)[order]


# Queries that are compared with a block at once: their scores fit the processor's cache.
_QUERY_CHUNK = 256


class _QueryBlock:
    """Query vectors with their best hits so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, excluded: _Excluded | None = None):
        self.ids, self.vectors, self.excluded = ids, vectors, excluded
        self.squares = np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64)
        self.best = _RunningTopK(len(ids), k)

    def score(self, x: np.ndarray, ids: np.ndarray, carry: pa.Array) -> None:
        """Offer each query its nearest rows of ``x``.

        They are picked by inner products, in single precision where its range allows. What may be among
        the best within the rounding error is kept, so no hit is lost.
        """
        best, kk = self.best, min(self.best.k, len(x))
        xsq = np.einsum("ij,ij->i", x, x, dtype=np.float64)
        scale = xsq.max() + 2 * np.sqrt(xsq.max() * self.squares)
        kind = np.float32 if scale.max() < 1e30 else np.float64
        slack = scale * (x.shape[1] + 16) * np.finfo(kind).eps + 1e-30
        rows, row_squares = x.astype(kind, copy=False).T, xsq.astype(kind)
        shut_queries, shut_rows = self.excluded.pairs(carry) if self.excluded else (np.empty(0, np.int64),) * 2
        found = []
        for lo in range(0, len(self.ids), _QUERY_CHUNK):
            part = slice(lo, lo + _QUERY_CHUNK)
            # The constant |q|^2 is left out, and so are elements that are zero in all of these queries, as in counts of words.
            queries = self.vectors[part].astype(kind, copy=False)
            used = np.flatnonzero(queries.any(axis=0))
            few = len(used) <= x.shape[1] // 2
            scores = (-2 * queries[:, used]) @ rows[used] if few else (-2 * queries) @ rows
            scores += row_squares
            shut = slice(*np.searchsorted(shut_queries, [lo, lo + len(scores)]))
            scores[shut_queries[shut] - lo, shut_rows[shut]] = np.inf
            limit = best.limit[part] - self.squares[part]
            if not np.isfinite(limit).all():
                limit = np.minimum(limit, np.partition(scores, kk - 1, axis=1)[:, kk - 1] + slack[part])
            limit = np.minimum(limit + slack[part] + 4 * np.finfo(kind).eps * np.abs(limit), np.finfo(kind).max)
            near = np.flatnonzero(scores <= limit.astype(kind)[:, None])
            found.append((near // len(x) + lo, near % len(x)))
        q, r = map(np.concatenate, zip(*found))
        if len(r):
            best.offer(q, _exact_distances(x, self.vectors, r, q), ids[r], carry, r)


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in larger batches, each sorted by ``group``."""
    held: list[pa.RecordBatch] = []
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        if held and (batch is None or sum(b.num_rows for b in held) >= _GATHERED_ROWS):
            whole = pa.concat_batches(held)
            held = []
            yield whole.take(pa.array(np.argsort(whole["group"].to_numpy(), kind="stable")))


def pack_blocks(
    rows: DataFrame,
    id_col: str,
    carry_col: str | None,
    vector: str,
    dim: int = DIM,
    group: str | None = None,
    size: int = CORPUS_BLOCK_ROWS,
) -> DataFrame:
    """Pack the valid vectors of ``rows`` into blocks of ``size`` at most: ``group``, ``ids``, ``carry`` and ``vectors``.

    With ``group``, an integer column, a block holds one group. Partitions sorted by it give the fewest blocks.
    """
    packed = rows.select(
        (F.col(group) if group else F.lit(0)).cast("int").alias("group"),
        F.col(id_col).cast("bigint").alias("id"),
        (F.col(carry_col) if carry_col else F.lit(None)).cast("string").alias("carry"),
        F.col(vector).alias("vector"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches) if group else batches:
            if not batch.num_rows:
                continue
            good, x = _vector_matrix(batch["vector"], dim)
            if not len(good):
                continue
            batch = batch.take(pa.array(good))
            groups = batch["group"].to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(groups[1:] != groups[:-1]) + 1])
            ends = np.append(starts[1:], len(groups))
            edges = np.concatenate([np.arange(s, e, size) for s, e in zip(starts, ends)] + [[len(groups)]])
            if pa.types.is_float32(batch["vector"].type.value_type):
                x = x.astype(np.float32)
            offsets = pa.array(edges, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(groups[edges[:-1]]),
                    pa.ListArray.from_arrays(offsets, batch["id"]),
                    pa.ListArray.from_arrays(offsets, batch["carry"]),
                    pa.array([x[s:e].tobytes() for s, e in zip(edges, edges[1:])], pa.binary()),
                ],
                names=["group", "ids", "carry", "vectors"],
            )

    return packed.mapInArrow(run, "group int, ids array<bigint>, carry array<string>, vectors binary")


def name_queries(blocks: DataFrame, *others: Column) -> DataFrame:
    """Packed ``blocks`` as a side to search for: numbered, with ``query_ids`` and ``queries``."""
    number = F.monotonically_increasing_id().alias("block")
    return blocks.select("group", number, F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), *others)


def pack_queries(
    queries: DataFrame,
    query_id: str,
    vector: str,
    dim: int = DIM,
    group: str | None = None,
    exclude: str | None = None,
    partitions: int | None = None,
    size: int = BLOCK_ROWS,
) -> DataFrame:
    """Blocks of ``size`` query vectors at most, written to the checkpoint folder: ``group``, ``block``, ``query_ids``, ``queries``.

    Without ``group``, ``partitions`` sets how many partitions they take. ``exclude`` is a column of arrays: carried values whose rows are no hits for the query. It
    adds ``excluded`` to the blocks.
    """
    if exclude:
        queries = queries.withColumn(exclude, F.to_json(exclude))
    if group:
        dealt = queries.repartitionByRange(group, query_id).sortWithinPartitions(group)
    else:
        # Without a number, adaptive execution sizes the partitions by bytes: few queries end up in one block.
        dealt = queries.repartition(*([partitions] if partitions else []), query_id)
    blocks = pack_blocks(dealt, query_id, exclude, vector, dim, group, size)
    return materialize(name_queries(blocks, *([F.col("carry").alias("excluded")] if exclude else [])))


def _matrix(block: bytes | pa.Buffer, rows: int, dim: int) -> np.ndarray:
    kind = np.float32 if len(block) == 4 * rows * dim else np.float64
    return np.frombuffer(block, kind).reshape(rows, dim)


def search_blocks(pairs: DataFrame, k: int, id_col: str, carry_col: str, dim: int = DIM, other_rows: bool = False) -> DataFrame:
    """The ``k`` nearest rows of every query over joined blocks, numbered from 1 by distance and id.

    With ``other_rows``, a row with the query's own id is no hit.
    """
    wanted = k + 1 if other_rows else k

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, _QueryBlock] = {}

        def found() -> Iterator[pa.RecordBatch]:
            for block in held.values():
                q, dist, ids, carried = block.best.found()
                columns = [pa.array(block.ids[q]), pa.array(ids), pa.array(carried, pa.string()), pa.array(dist)]
                yield pa.RecordBatch.from_arrays(columns, names=["query_id", id_col, carry_col, "distance"])
            held.clear()

        for batch in batches:
            for i in range(batch.num_rows):
                number = batch["block"][i].as_py()
                if number not in held:
                    if sum(len(b.ids) for b in held.values()) >= 2 * TASK_QUERIES:
                        yield from found()
                    query_ids = batch["query_ids"].slice(i, 1).flatten().to_numpy()
                    excluded = _Excluded(batch["excluded"].slice(i, 1).flatten()) if "excluded" in batch.schema.names else None
                    held[number] = _QueryBlock(query_ids, _matrix(batch["queries"][i].as_py(), len(query_ids), dim), wanted, excluded)
                ids = batch["ids"].slice(i, 1).flatten().to_numpy()
                x = _matrix(batch["vectors"][i].as_buffer(), len(ids), dim)
                held[number].score(x, ids, batch["carry"].slice(i, 1).flatten())
        yield from found()

    columns = pairs.select("block", "query_ids", "queries", "ids", "carry", "vectors", *[c for c in pairs.columns if c == "excluded"])
    hits = columns.mapInArrow(run, f"query_id bigint, `{id_col}` bigint, `{carry_col}` string, distance double")
    if other_rows:
        hits = hits.where(F.col("query_id") != F.col(id_col))
    # A query has at most k hits from each task or cluster that it searched.
    nearest = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", id_col))
    hits = hits.withColumn("hit_rank", nearest).where(F.col("hit_rank") <= k)
    return hits.select("query_id", "hit_rank", id_col, carry_col, "distance")


def exact_knn(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = 100,
    *,
    id_col: str = "review_id",
    carry_col: str = "parent_asin",
    vector: str = "embedding",
    query_id: str = "query_id",
    query_vector: str = "embedding",
    dim: int = DIM,
    other_rows: bool = False,
    exclude: str | None = None,
) -> DataFrame:
    """The ``k`` nearest corpus rows of every query by squared L2 distance.

    ``corpus`` holds ``id_col``, ``carry_col`` and ``vector``; rows whose vector is
    not a finite ``dim``-vector are skipped. ``queries`` holds ``query_id`` and
    ``query_vector``; invalid query vectors find nothing. Returns
    ``query_id bigint, hit_rank int, <id_col> bigint, <carry_col> string,
    distance double`` with ``hit_rank`` from 1 in ``(distance, id)`` order and
    ``min(k, valid rows)`` rows per query. With ``other_rows``, a row with the query's
    own id is no hit. ``exclude`` is a column of ``queries`` with the values of ``carry_col``
    whose rows are no hits for the query. The work is the number of queries times the number of rows.
    """
    number, cores = queries.count(), queries.sparkSession.sparkContext.defaultParallelism
    # A task finds k hits for each of its queries, and the more rows it sees, the fewer come near its best. So the
    # queries are dealt out first, and the rows only as far as keeps all cores busy.
    shares = max(1, -(-number // TASK_QUERIES), min(cores, -(-number // BLOCK_ROWS)))
    # Every block of rows is moved once for each block of queries, so these are as large.
    blocks = pack_queries(queries, query_id, query_vector, dim, exclude=exclude, partitions=shares, size=CORPUS_BLOCK_ROWS)
    rows = pack_blocks(corpus, id_col, carry_col, vector, dim).drop("group")
    if shares > 1:
        # Each share reads all rows.
        rows = materialize(rows)
    rows = rows.coalesce(-(-2 * cores // shares))
    # The hint keeps Spark from broadcasting a side, whose size is not known to be small. Tasks read the
    # rows as a stream and hold the blocks of one share of the queries.
    pairs = rows.hint("shuffle_replicate_nl").crossJoin(blocks.drop("group"))
    return search_blocks(pairs, k, id_col, carry_col, dim, other_rows)
