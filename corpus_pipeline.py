"""The corpus pipeline: from raw documents to token ids for training.

Each stage is a function of ``(spark, docs, store)`` that returns a DataFrame. All but the
last return the columns of ``documents``. ``run`` writes each stage's result to the shared
checkpoint folder and reads it again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewrank.llm import jobs
from reviewrank.session import checkpoint_dir

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("line dedup", jobs.drop_repeated_lines),
    ("SimHash near-dedup", jobs.drop_near_duplicates),
    ("benchmark decontamination", jobs.drop_benchmark_documents),
    ("BPE encoding", jobs.encode_documents),
]


def run(spark: SparkSession, store: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of the folder ``store``."""
    docs = spark.read.parquet(f"{store}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, store).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
