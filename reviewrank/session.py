"""Session-level helpers: the shared checkpoint folder and lineage cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, registering it with the context.

    The folder comes from the session setting ``spark.checkpoint.dir``. Jobs that
    must pin a layout (range bounds are sampled) or cut a long lineage write there,
    so it has to be a folder every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: give the session a shared folder for checkpoints"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it.

    Used where a plan would otherwise be evaluated twice with different results
    (sampled range bounds, partition ids) or where a lineage must survive the loss
    of executors.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
