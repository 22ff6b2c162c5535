"""Helpers shared by the corpus operators: whole-text passes in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a map that tells tasks which hashes a table holds (8 MB, whatever the table's size).
MAP_BITS = 2**26


def map_texts(
    docs: DataFrame,
    measure: Callable[[], Callable[[list[str | None]], dict]],
    fields: str,
    *keys: str,
    text: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: its ``keys`` (``doc_id`` by default) and the columns that ``measure`` computes.

    ``measure()`` is called once per task and returns a function from a list of whole
    texts (null as ``None``) to a dict of columns; ``fields`` is their DDL. Only the
    keys and the text leave the JVM.
    """
    keys = keys or ("doc_id",)
    schema = ", ".join([*(f"`{k}` {dict(docs.dtypes)[k]}" for k in keys), fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = measure()
        for batch in batches:
            if batch.num_rows:
                columns = function(batch.column(len(keys)).to_pylist())
                arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *arrays], names=[*keys, *columns])

    return docs.select(*keys, text).mapInArrow(run, schema)


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row for held-out tests: the CRC-32 of its key as text, modulo ``folds``."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds


def bit_map(hashes: DataFrame) -> bytes:
    """A map of fixed size with a bit for each hash in the only column of ``hashes``, a long."""
    # These functions number bits and pages from 1.
    bit = F.pmod(F.col(hashes.columns[0]), F.lit(MAP_BITS)) + 1
    pages = hashes.select(F.bitmap_bucket_number(bit).alias("page"), F.bitmap_bit_position(bit).alias("bit"))
    out = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    # At most one row of 4 KB for each page of the map.
    for r in pages.groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        out[r.page - 1] = np.frombuffer(r.bits, np.uint8)
    return out.tobytes()


def mapped(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of ``hashes`` (unsigned) are set in a map."""
    bit = hashes % np.uint64(MAP_BITS)
    return (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
