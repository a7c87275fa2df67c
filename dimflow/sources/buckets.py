"""Keyed tables in folders by range of the key, so that a load rewrites only what it changes.

A table's state names a folder for each bucket.  An upsert writes the buckets that its changes
touch to new folders and goes on using the old ones for the rest, so earlier states stay readable.
Buckets follow ranges of the key, not hashes: new keys mostly make new buckets, and recent rows,
which change most, lie together.  A bucket never holds more keys than its width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "key_bucket"
_FILE = "_file"
#: Keys in a bucket, and files that a full one is spread over.  One task sorts the rows of a file in
#: memory, and a key may have several.
BUCKET_KEYS = 8_000_000
FILES = 32
#: Where an empty table keeps its schema.
_NONE = -1


def _folder(location: str, bucket: int) -> str:
    return f"{location}/{BUCKET}={bucket}"


def part_write(rows: DataFrame, location: str) -> list[int]:
    """Writes ``rows`` at ``location``, each in the part that its column :data:`BUCKET` names, and
    returns the parts that have rows."""
    rows.write.partitionBy(BUCKET).parquet(location)
    spark = rows.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [entry.getPath().getName() for entry in entries if entry.isDirectory()]
    found = [int(name.partition("=")[2]) for name in names if name.startswith(f"{BUCKET}=")]
    if not found:
        rows.drop(BUCKET).limit(0).write.parquet(_folder(location, _NONE))
    return sorted(found)


def _bucket_of(key: str, width: int) -> Column:
    """Rows without a key share a bucket of their own or a negative one."""
    return F.coalesce(F.expr(f"`{key}` div {width}"), F.lit(_NONE))


def _placed(df: DataFrame, key: str, width: int) -> DataFrame:
    """``df`` with each row's bucket and file, rows of the same file together."""
    file = F.pmod(F.xxhash64(key), F.lit(FILES))
    return df.withColumn(BUCKET, _bucket_of(key, width)).withColumn(_FILE, file).repartition(BUCKET, _FILE)


def bucket_write(df: DataFrame, key: str, location: str, width: int = BUCKET_KEYS) -> list[int]:
    """Writes ``df`` at ``location`` by bucket of ``key`` and returns the buckets that have rows."""
    return part_write(_placed(df, key, width).drop(_FILE), location)


def bucket_state(written: Iterable[int], location: str) -> dict[int, str]:
    """The state of a table whose buckets were all written at ``location``."""
    return dict.fromkeys(written, location) or {_NONE: location}


def bucket_scan(spark: SparkSession, state: Mapping[int, str], schema: StructType | None = None) -> DataFrame:
    """The rows of a table whose ``state`` gives the location of each bucket."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[_folder(location, bucket) for bucket, location in sorted(state.items())])


def bucket_merge(
    current: Mapping[int, str],
    delta: Mapping[int, str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schemas: tuple[StructType, StructType],
    spark: SparkSession,
    key: str,
    location: str,
    width: int = BUCKET_KEYS,
) -> dict[int, str]:
    """The table's state once ``merge(rows, changes)`` has been applied to the buckets in ``delta``,
    which are written at ``location``.  ``schemas`` are those of the table and of the changes."""
    old = {bucket: current[bucket] for bucket in delta if bucket in current}
    changes = bucket_scan(spark, delta, schemas[1])
    if old:
        written = bucket_write(merge(bucket_scan(spark, old, schemas[0]), changes), key, location, width)
    else:
        # No rows meet the changes, which lie in their buckets already and need no shuffle.
        merged = merge(spark.createDataFrame([], schemas[0]), changes)
        written = part_write(merged.withColumn(BUCKET, _bucket_of(key, width)), location)
    state = {bucket: place for bucket, place in current.items() if bucket not in delta} | dict.fromkeys(written, location)
    return state or {_NONE: location}


def _upserted(rows: DataFrame, changes: DataFrame, key: str, width: int) -> DataFrame:
    """:func:`~dimflow.operators.incremental.upsert` of rows in buckets, with the bucket of each row.

    Rows and changes meet where they are going to be written, so they are moved once and not once
    more for a join.  They come out in order of their buckets, as a write by bucket needs them:
    what a task holds is sorted once and not again for the write."""
    marked = rows.withColumn("_changed", F.lit(False)).unionByName(changes.withColumn("_changed", F.lit(True)))
    # A null key equals no other, so rows without a key stay.
    replaced = F.max("_changed").over(Window.partitionBy(BUCKET, _FILE, key)) & F.col(key).isNotNull()
    kept = _placed(marked, key, width).withColumn("_replaced", replaced).where("_changed or not _replaced")
    return kept.select(*rows.columns, BUCKET)


def bucket_upsert(
    current: Mapping[int, str] | None, changes: DataFrame, key: str, changed_at: str, merged_at: str, width: int = BUCKET_KEYS
) -> tuple[dict[int, str], dict[int, str]]:
    """Upserts ``changes`` into a table in buckets (None on a first load).

    The changes are written at ``changed_at``.  For a bucket that the table did not have, that is
    its state; those that it had are merged with them and written at ``merged_at``.  Returns the
    state of the changes and the table's new one."""
    touched = dict.fromkeys(bucket_write(changes, key, changed_at, width), changed_at)
    delta = bucket_state(touched, changed_at)
    if current is None:
        return delta, delta
    state, again = {**touched, **current}, {bucket: changed_at for bucket in touched if bucket in current}
    if again:
        old = {bucket: current[bucket] for bucket in again}
        rows, new = (bucket_scan(changes.sparkSession, part, changes.schema) for part in (old, again))
        state |= dict.fromkeys(part_write(_upserted(rows, new, key, width), merged_at), merged_at)
    return delta, state
