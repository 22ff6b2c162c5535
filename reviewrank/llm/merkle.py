"""A manifest of a dataset as a tree of SHA-256 digests, with a proof for every row.

Rows are leaves, ordered within their source. Every ``WAYS`` neighbours are hashed into a
parent until a source has one digest, and the sources' digests are joined into one root in
the same way. A parent keeps a copy of its hash state before each child. To see what a
changed child does to the root, hashing resumes from that state with the new digest and the
siblings to its right, so nothing to its left is hashed again.

Trees are cut into segments of neighbours, which one task lifts by several levels at once. The digests of the segments form a far smaller tree, which is cut again, so
a source that holds most rows is spread over as many tasks as any other part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reviewrank.operators.numbering import sorted_row_number
from reviewrank.session import materialize

WAYS = 3
#: Levels that one task lifts a segment by: 2,187 leaves are below them.
LEVELS = 7

_PATH = "array<struct<left: string, right: string>>"


class Parent:
    """A node over up to ``WAYS`` digests, with its hash state before each of them."""

    def __init__(self, children: list[str]):
        state = hashlib.sha256()
        self.children, self._before = children, []
        for child in children:
            self._before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """The digests to the left and to the right of a child, concatenated."""
        return "".join(self.children[:slot]), "".join(self.children[slot + 1 :])

    def replaced(self, slot: int, digest: str) -> str:
        """The node's digest if the child at ``slot`` had another one."""
        state = self._before[slot].copy()
        state.update((digest + "".join(self.children[slot + 1 :])).encode())
        return state.hexdigest()


def lift(digests: list[str], segment: int, height: int) -> list[list[Parent]]:
    """The parents over one segment, level by level.

    The first segment of a tree stops at a single node, as it may be all of the tree. Others
    are lifted by ``height`` levels, as the nodes beside them are.
    """
    levels: list[list[Parent]] = []
    while len(digests) > 1 or (segment and len(levels) < height):
        levels.append([Parent(digests[i : i + WAYS]) for i in range(0, len(digests), WAYS)])
        digests = [p.digest for p in levels[-1]]
    return levels


def _map_segments(segments: DataFrame, run: Callable[[dict], Iterator[tuple]], fields: str) -> DataFrame:
    """The rows of ``fields`` that ``run`` makes of each segment."""
    schema = StructType.fromDDL(fields)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        for batch in batches:
            # One segment at a time: the paths of its leaves take more room than the leaves.
            for i in range(batch.num_rows):
                columns = zip(*run(batch.slice(i, 1).to_pylist()[0]))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return segments.mapInArrow(task, schema)


def _climb(nodes: DataFrame, height: int, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees over ``nodes`` (``tree``, ``at``, ``digest``): the segments of each tier, and the top of each tree."""

    def top(s: dict) -> Iterator[tuple]:
        digests = [n["digest"] for n in s["nodes"]]
        levels = lift(digests, s["segment"], height)
        yield s["tree"], s["segment"], levels[-1][0].digest if levels else digests[0]

    tiers: list[DataFrame] = []
    while True:
        group = nodes.groupBy("tree", F.expr(f"at div {WAYS**height}").alias("segment"))
        segments = materialize(group.agg(F.sort_array(F.collect_list(F.struct("at", "digest", *carried))).alias("nodes")))
        tiers.append(segments)
        nodes, carried = materialize(_map_segments(segments, top, "tree string, at bigint, digest string")), ()
        if segments.where("segment > 0").isEmpty():
            return tiers, nodes.select("tree", "digest")


def _paths(levels: list[list[Parent]], count: int, above: list[dict]) -> list[list[dict]]:
    """For each of ``count`` nodes, the siblings on its way to the root, nearest first."""
    paths = [above]
    for parents in reversed(levels):
        paths = [
            [dict(zip(("left", "right"), p.siblings(slot))), *path] for p, path in zip(parents, paths) for slot in range(len(p.children))
        ]
    return paths[:count]


def _descend(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The path to the root of every node of the lowest of ``tiers``: ``tree``, ``at`` and ``path``."""

    def run(s: dict) -> Iterator[tuple]:
        digests = [n["digest"] for n in s["nodes"]]
        for node, path in zip(s["nodes"], _paths(lift(digests, s["segment"], height), len(digests), s["path"])):
            yield s["tree"], node["at"], path

    for segments in reversed(tiers):
        joined = segments.join(above.withColumnRenamed("at", "segment"), ["tree", "segment"])
        above = _map_segments(joined, run, f"tree string, at bigint, path {_PATH}")
    return above


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 in hex over the columns: ``-`` for null, else the bytes of the value as text, ``:`` and the value."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def build_manifest(leaves: DataFrame, height: int = LEVELS) -> DataFrame:
    """The tree over ``leaves`` (``doc_id``, ``source``, ``leaf`` and ``current``), with a proof for each.

    ``current`` is the digest of the row as it is found now, which may differ from ``leaf``,
    the recorded one. Returns ``doc_id``, ``leaf``, ``subroot`` (the source's digest), ``root``,
    ``proof`` (per level the siblings' digests to the ``left`` and ``right``) and ``folded_root``,
    the root that ``current`` leads to with the recorded siblings.

    Leaves ascend by ``doc_id``, null first, and by digest where ids repeat; sources ascend by
    their bytes, null first. A task lifts a part of a tree by ``height`` levels. Repeated rows are leaves of their own. No rows give no tree.
    """
    # A null source sorts first and joins like any other.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    rows = leaves.select(tree, "doc_id", F.col("leaf").alias("digest"), F.when(F.col("current") != F.col("leaf"), F.col("current")).alias("current"))
    placed = sorted_row_number(rows, [F.col("doc_id").asc_nulls_first(), "digest"], ["tree"], "at", start=0)
    tiers, subroots = _climb(placed, height, "doc_id", "current")

    sources = sorted_row_number(subroots.withColumnRenamed("tree", "source"), ["source"], name="at", start=0, tiebreak=False)
    sources = materialize(sources.withColumn("tree", F.lit("")))
    source_tiers, root = _climb(sources, height)
    start = root.select("tree", F.lit(0).cast("bigint").alias("at"), F.array().cast(_PATH).alias("path"))
    above = _descend(source_tiers, start, height).join(sources.select("at", "source", F.col("digest").alias("subroot")), "at")
    tops = materialize(above.select(F.col("source").alias("tree"), "subroot", root.select("digest").scalar().alias("root"), "path"))

    segment_paths = _descend(tiers[1:], tops.select("tree", F.lit(0).cast("bigint").alias("at"), "path"), height)
    joined = tiers[0].join(segment_paths.withColumnRenamed("at", "segment"), ["tree", "segment"]).join(tops.drop("path"), "tree")

    def run(s: dict) -> Iterator[tuple]:
        digests = [n["digest"] for n in s["nodes"]]
        levels = lift(digests, s["segment"], height)
        # The states above the segment are kept for all of its leaves.
        higher = [(hashlib.sha256(step["left"].encode()), step["right"]) for step in s["path"]]
        for i, (node, path) in enumerate(zip(s["nodes"], _paths(levels, len(digests), s["path"]))):
            folded, at = node["current"] or node["digest"], i
            for parents in levels:
                at, slot = divmod(at, WAYS)
                folded = parents[at].replaced(slot, folded)
            for before, right in higher:
                state = before.copy()
                state.update((folded + right).encode())
                folded = state.hexdigest()
            yield node["doc_id"], node["digest"], s["subroot"], s["root"], path, folded

    fields = f"doc_id bigint, leaf string, subroot string, root string, proof {_PATH}, folded_root string"
    return _map_segments(joined, run, fields)


def manifest_digests(docs: DataFrame, current: Column, height: int = LEVELS) -> DataFrame:
    """The manifest of ``docs`` and whether each row still verifies with ``current`` as its text.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of the siblings from
    leaf to root), ``folded_root`` and ``verified``.
    """
    leaf = leaf_digest("doc_id", "source", "lang", "n_chars", "text")
    now = leaf_digest("doc_id", "source", "lang", "n_chars", current)
    found = build_manifest(docs.select("doc_id", "source", leaf.alias("leaf"), now.alias("current")), height)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["left"], s["right"])), "")
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
