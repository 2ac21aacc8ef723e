"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from eventfold.session import scratch_root


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under a fresh folder and return what was written.

    Later steps read the files instead of computing the rows again, also after an executor
    is lost.  The folder stays until the shared folder is cleaned, since returned
    DataFrames are lazy and may read it at any time.
    """
    path = f"{scratch_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
