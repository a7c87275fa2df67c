"""Bounded samples of labelled documents, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """text and label (int) of at most rows labelled documents, the same ones on every run.

    Labels or texts that are null, and labels without a document, are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null")
    # rows bounds the sample's ids, so they can go to every task.
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
