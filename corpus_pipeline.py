"""From raw documents to training tokens, in stages that each write their result.

Toxic documents go, one document of each group of near duplicates stays, documents with benchmark
items go, personal data is replaced, and what is left is encoded.  STAGES lists the steps in
order; each takes (spark, docs, folder) and returns the next step's docs.  folder holds the
tables beside documents: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.bpe import encode_and_decode, vocabulary_path
from dimflow.llm.contamination import benchmark_hits
from dimflow.llm.jaccard import shingle_components
from dimflow.llm.pii import sanitised
from dimflow.llm.storage import written
from dimflow.llm.toxicity import TOXIC_SEVERITY, fit_severity, severity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without those whose expected severity is half a grade or more; null texts stay."""
    model = fit_severity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.select(*docs.columns, severity(model, "text").alias("__severity"))
    return scored.where(F.col("__severity") < TOXIC_SEVERITY).drop("__severity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Blank and null texts are in no group and stay.  Of rows with equal id and text one stays.
    """
    groups = written(shingle_components(docs), "groups")
    # One key for the join and for repeated rows, so that texts are dealt out once; null is a key too.
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__key")
    kept = groups.where("doc_id <=> component_id").select(key).distinct()
    return docs.select("*", key).join(kept, "__key", "left_semi").dropDuplicates(["__key", "text"]).drop("__key")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """docs without those that contain a benchmark item."""
    hits = benchmark_hits(spark.read.parquet(f"{folder}/benchmark.parquet"), "text")
    return docs.select(*docs.columns, hits.alias("__hits")).where(F.size("__hits") == 0).drop("__hits")


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All docs, with personal data in text replaced by its kind, and n_chars brought up to date.

    Other columns stay as they are, whatever their names: they travel packed into one."""
    packed = docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row"))
    clean = sanitised(packed)
    clean = clean.select(*[F.col(c) if c in ("doc_id", "text") else F.col("row").getField(c).alias(c) for c in docs.columns])
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All docs with n_tokens, token_ids (little-endian 32-bit numbers) and the decoded text.

    These take the place of columns that have their names already."""
    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "token_ids", "decoded")]
    coded = docs.select(*kept, encode_and_decode("text", vocabulary_path()).alias("__coded"))
    return coded.select(
        *kept,
        F.expr("cast(octet_length(__coded.ids) / 4 as long)").alias("n_tokens"),
        F.col("__coded.ids").alias("token_ids"),
        F.col("__coded.decoded").alias("decoded"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
