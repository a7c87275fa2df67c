"""Intermediate tables, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from dimflow.session import ensure_checkpoint_dir


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df as a Parquet table in the session's shared checkpoint folder, read back.

    This cuts the lineage: a lost executor costs no more than the tasks that it was running.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
