"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is cut into blocks. Two fingerprints that differ in at most ``max_distance``
bits agree on all but that many blocks, so they meet in at least one table that is keyed
by the remaining blocks. Candidates that share such a key are compared bit by bit.
Documents with the same fingerprint are linked as one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.llm import linking
from reviewrank.llm.texts import map_texts
from reviewrank.session import materialize


def _fingerprint(text: str, words: int) -> int:
    """The fingerprint as a signed number: bit by bit the majority of the shingles' hashes."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(words, len(parts))
    spans = zip(starts[: len(parts) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], 42) for s, e in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits`` (the 64-bit fingerprint as a long) of every whole text.

    Texts are lower-cased in A-Z and cut at ASCII white space. A text with fewer than
    ``words`` words is one shingle; a null text and one without words get zero.
    """

    def start():
        return lambda texts: {"bits": pa.array([_fingerprint(t or "", words) for t in texts], pa.int64())}

    return map_texts(docs, start, "bits bigint")


def _masks(distance: int, blocks: int) -> list[int]:
    """Signed masks that keep all but ``distance`` of the blocks, one for each choice."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    chosen = (sum(c) for c in combinations(block, blocks - distance))
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def link_fingerprints(prints: DataFrame, max_distance: int = 4, blocks: int | None = None) -> DataFrame:
    """``bits`` and ``component_id`` for each distinct fingerprint of ``prints`` (``doc_id``, ``bits``).

    More ``blocks`` make more, finer tables; the default keeps two blocks more than
    ``max_distance``. Links are complete for any number.
    """
    blocks = blocks or max_distance + 2
    groups = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("node")))
    tables = F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in _masks(max_distance, blocks)])
    rows = groups.select("bits", "node", F.posexplode(tables).alias("table", "key"))
    bucket = ["table", "key"]

    def run(batches):
        for t, ends in linking.whole_buckets(batches, [*bucket, "_low", "_high"]):
            bits, node, low, high, part = (t[c].to_numpy() for c in ("bits", "node", "_low", "_high", "_part"))
            near: list[tuple[np.ndarray, np.ndarray]] = []
            root, held = np.arange(len(bits)), 0
            for i, j in linking.pairs_within(ends, low, high, part):
                close = np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= max_distance
                close &= root[i] != root[j]
                near.append((i[close], j[close]))
                held += int(close.sum())
                if held > 1_000_000:
                    near, held = [(np.arange(len(bits)), root := _joined(near, root))], 0
            root = _joined(near, root)
            linked = root != np.arange(len(bits))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], names=["a", "b"])

    def _joined(near, root):
        own = np.arange(len(root))
        return linking.forest(np.concatenate([own, *(i for i, _ in near)]), np.concatenate([root, *(j for _, j in near)]), len(root))

    links = linking.deal_buckets(rows, bucket, "node").mapInArrow(run, "a bigint, b bigint")
    components = linking.connected_components(links)
    joined = groups.join(components, groups["node"] == components["node"], "left")
    return joined.select("bits", F.coalesce("component", groups["node"]).alias("component_id"))


def simhash_near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_distance`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 lowercase hex digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links. Texts without words share the fingerprint
    zero and are linked like any others. Repeated rows each get a row; a row with a null
    ``doc_id`` gets the component of the documents with its fingerprint, or null.
    """
    prints = materialize(fingerprints(docs, words))
    linked = link_fingerprints(prints.where("doc_id is not null"), max_distance)
    return prints.join(linked, "bits", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, words: int = 4, max_distance: int = 4) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each group, that with the smallest id.

    Rows with one id are one document and stay or go together. Rows with a null ``doc_id``
    cannot stand for a group and stay.
    """
    groups = simhash_near_duplicates(docs.select("doc_id", "text"), words, max_distance)
    first = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    return docs.join(first.where("not first").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
