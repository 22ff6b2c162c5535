"""The versioned vector store, and slices read from a store of review shards."""

import pytest

from reviewrank.plans import ingest
from reviewrank.plans.reviews import review_row_range
from reviewrank.sources import tables, vector_store
from reviewrank.sources.parquet import write_parquet


def _vectors(spark, rows):
    """Made-up vectors of one value, from (review_id, batch, value)."""
    return spark.createDataFrame([(i, "A", [v], b) for i, b, v in rows], tables.VECTOR_SCHEMA)


def _held(df):
    return sorted((r.review_id, r.batch, r.embedding[0]) for r in df.collect())


def test_batches_are_replaced_whole(spark, scratch):
    first = vector_store.replace_batches(_vectors(spark, [(1, 0, 1.0), (2, 0, 1.0), (3, 1, 1.0)]), scratch)
    before = vector_store.read(spark, scratch)
    second = vector_store.replace_batches(_vectors(spark, [(1, 0, 2.0), (4, 2, 2.0)]), scratch, emptied=[1])
    assert _held(vector_store.read(spark, scratch)) == [(1, 0, 2.0), (4, 2, 2.0)]
    assert _held(vector_store.read(spark, scratch, [2, 9])) == [(4, 2, 2.0)]
    assert vector_store.read(spark, scratch, [1]).isEmpty()
    # A reader that began earlier, or asks for the earlier state, sees the old batches.
    assert _held(before) == _held(vector_store.read(spark, scratch, version=first)) == [(1, 0, 1.0), (2, 0, 1.0), (3, 1, 1.0)]
    log = {(r.version, r.batch): r.rows for r in vector_store.history(spark, scratch).collect()}
    assert log == {(first, 0): 2, (first, 1): 1, (second, 0): 1, (second, 2): 1, (second, 1): 0}


def test_a_write_that_stopped_midway_changes_nothing(spark, scratch):
    vector_store.replace_batches(_vectors(spark, [(1, 0, 1.0)]), scratch)
    # Files of a later version without an entry in the log, as a crash leaves them.
    write_parquet(_vectors(spark, [(1, 0, 9.0)]), f"{scratch}/version={2**62}", partition_by=["batch"])
    assert _held(vector_store.read(spark, scratch)) == [(1, 0, 1.0)]
    with pytest.raises(Exception, match="no batch"):
        vector_store.replace_batches(_vectors(spark, [(1, 0, 5.0), (2, None, 5.0)]), scratch)
    assert _held(vector_store.read(spark, scratch)) == [(1, 0, 1.0)]


def test_slices_open_only_the_files_that_hold_them(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/odd")
    path, total = f"{scratch}/shards", reviews.count()
    ingest.ingest_reviews(reviews, path, rows_per_shard=total // 6)
    for start, end in [(0, 10), (total // 6 - 5, total // 6 + 5), (total - 3, total + 50), (5, 5), (total, total + 9)]:
        found = ingest.stored_slice(spark, path, start, end)
        wanted = review_row_range(reviews, start, end)
        assert found.columns == wanted.columns
        assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))
    assert len(ingest.stored_slice(spark, path, 0, 10).inputFiles()) == 1
    assert len(spark.read.parquet(path).inputFiles()) >= 6
