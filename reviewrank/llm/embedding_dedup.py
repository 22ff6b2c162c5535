"""Near-duplicate embedding vectors by random-hyperplane sign hashing.

Each of several tables hashes a vector to the signs of its products with random
hyperplanes. Vectors of one label that share a hash are candidates, and their exact
cosine decides. A pair counts in the first table where it meets, so links can be summed
without listing pairs. Equal vectors are compared as one and counted by weight.

The hyperplanes of a table grow with the size of a label, so that buckets do not. Fewer
hyperplanes need fewer tables for the same recall, and so fewer copies of each vector.
"""

from __future__ import annotations

import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm import linking
from reviewrank.session import checkpoint_dir, materialize

#: Vectors that a bucket should hold, and the fewest and most hyperplanes of a table.
BUCKET, FEWEST, MOST = 1024, 2, 15
#: Share of the pairs right at the least cosine that may meet in no table.
MISSED = 0.0004
#: Pairs whose cosines a task holds at once.
BLOCK = 1_000_000


def tables_for(planes: int, min_cosine: float, missed: float = MISSED) -> int:
    """Tables of ``planes`` hyperplanes after which at most ``missed`` of the pairs at ``min_cosine`` have not met."""
    meet = (1 - math.acos(min_cosine) / math.pi) ** planes
    return 1 if meet == 1 else math.ceil(math.log(missed) / math.log1p(-meet))


def _hashes(vectors: list, planes: np.ndarray, min_cosine: float) -> list[np.ndarray]:
    """The hash of each vector in each table. Vectors of one length and number of planes share their hyperplanes."""
    out: list[np.ndarray] = [np.empty(0)] * len(vectors)
    kinds = np.array([(len(v), p) for v, p in zip(vectors, planes)])
    for size, p in np.unique(kinds, axis=0):
        rows = np.flatnonzero((kinds == (size, p)).all(1))
        tables = tables_for(int(p), min_cosine)
        normals = np.random.default_rng([int(size), int(p)]).standard_normal((size, tables * p))
        signs = (np.array([vectors[r] for r in rows], float) @ normals > 0).reshape(len(rows), tables, p)
        for r, c in zip(rows, (signs << np.arange(p)).sum(2).astype(np.int16)):
            out[r] = c
    return out


def _links(units: np.ndarray, codes: np.ndarray, table: int, weight: np.ndarray, part: np.ndarray | None, min_cosine: float):
    """Links of each row of a bucket to others that it first meets in ``table``, and the smallest row it reaches.

    With ``part``, only rows of different parts are compared.
    """
    n = len(units)
    links, root = np.zeros(n, np.int64), np.arange(n)
    step = max(1, BLOCK // n)
    for at in range(0, n, step):
        i, j = np.nonzero(units[at : at + step] @ units[at:].T >= min_cosine)
        i, j = i[i < j] + at, j[i < j] + at
        if part is not None:
            i, j = i[part[i] != part[j]], j[part[i] != part[j]]
        if len(i):
            first = (codes[i] == codes[j]).argmax(1) == table
            i, j = i[first], j[first]
            np.add.at(links, i, weight[j])
            np.add.at(links, j, weight[i])
            root = linking.forest(np.append(np.arange(n), i), np.append(root, j), n)
    return links, root


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = 0.93, bucket_rows: int = BUCKET) -> DataFrame:
    """Link vectors of one label with a cosine of ``min_cosine`` or more.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Returns one row per distinct
    row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable) and ``kept`` (whether the row is that one). A null label and a
    vector that is null, empty, zero or not finite throughout link with nothing. Buckets hold
    about ``bucket_rows`` vectors where these spread evenly; larger ones are cut into parts.
    """
    spark, types = embeddings.sparkSession, dict(embeddings.dtypes)
    rows = embeddings.select("vec_id", "embedding", "label").distinct()
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    fit = F.coalesce(finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull(), F.lit(False))
    # Two independent hashes name a vector wherever its values are not needed.
    names = F.xxhash64("label", "embedding").alias("a"), F.hash("embedding", "label").alias("b")
    rows = materialize(rows.select("*", fit.alias("_fit"), *names))
    good = rows.where("_fit")
    folder = f"{checkpoint_dir(spark)}/vectors-{uuid.uuid4()}"

    def stored(small: DataFrame, name: str) -> DataFrame:
        """Written as a file, a small table has a known size, by which Spark picks the join."""
        small.write.parquet(f"{folder}/{name}")
        return spark.read.schema(small.schema).parquet(f"{folder}/{name}")

    planes = F.greatest(F.lit(FEWEST), F.least(F.lit(MOST), F.ceil(F.log2(F.count("*") / bucket_rows)))).cast("int")
    labels = stored(good.groupBy("label").agg(planes.alias("planes")), "labels")
    vectors = good.groupBy("label", "embedding", "a", "b").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    vectors = vectors.join(labels, "label").select("label", "embedding", "a", "b", "node", "weight", "planes")

    def add_hashes(batches):
        for b in batches:
            if b.num_rows:
                codes = _hashes(b["embedding"].to_pylist(), b["planes"].to_numpy(), min_cosine)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(codes, pa.list_(pa.int16()))], names=[*b.schema.names, "codes"])

    fields = f"label {types['label']}, embedding {types['embedding']}, a bigint, b int, node bigint, weight bigint, planes int"
    hashed = materialize(vectors.mapInArrow(add_hashes, f"{fields}, codes array<smallint>"))
    buckets = hashed.select(
        "label", "embedding", "node", "weight", "codes", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code")
    )
    bucket = ["label", "size", "table", "code"]

    def run(batches):
        for t, ends in linking.whole_buckets(batches, [*bucket, "_low", "_high"]):
            node, weight, table, size, low, high, part = (
                t[c].to_numpy() for c in ("node", "weight", "table", "size", "_low", "_high", "_part")
            )
            values, codes = (t[c].combine_chunks().flatten().to_numpy() for c in ("embedding", "codes"))
            tables = t["codes"].combine_chunks().value_lengths().to_numpy()
            value_at, code_at = (np.append(0, np.cumsum(x, dtype=np.int64)) for x in (size, tables))
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            bounds = np.unique(np.append(0, ends))
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    units = values[value_at[a] : value_at[b]].reshape(b - a, -1).astype(float)
                    units /= np.abs(units).max(1, keepdims=True)
                    units /= np.sqrt(np.square(units).sum(1, keepdims=True))
                    known = codes[code_at[a] : code_at[b]].reshape(b - a, -1)
                    parts = part[a:b] if low[a] != high[a] else None
                    links[a:b], local = _links(units, known, table[a], weight[a:b], parts, min_cosine)
                    root[a:b] = local + a
            linked = links > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[linked]) for x in (node, node[root], links)], names=["a", "b", "links"]
            )

    dealt = linking.deal_buckets(buckets, bucket, "node", large=stored(linking.large_buckets(buckets, bucket), "large"))
    met = materialize(dealt.mapInArrow(run, "a bigint, b bigint, links bigint"))
    links = met.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = linking.connected_components(met.select("a", "b"))
    found = hashed.select("a", "b", "node", "weight").join(links, "node", "left").join(components, "node", "left").select(
        "a",
        "b",
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    linked = good.select("vec_id", "a", "b").join(found, ["a", "b"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not _fit").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
