"""Where jobs keep their own outputs and progress.

Jobs that must write (datasets, streaming progress, lineage cuts) use a folder
under the shared directory the cluster names in ``spark.checkpoint.dir``, so
every executor sees it and it survives the loss of any one machine.  Where that is
unset, a folder in the warehouse, which executors share too, takes its place.  Each
run takes a fresh sub-folder; nothing is ever deleted here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory, set on the session if it was not yet."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir", None)
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused path under the shared directory for one run of a job."""
    return f"{shared_dir(spark)}/storefront/{label}-{uuid.uuid4().hex[:12]}"
