"""The daily refresh of the retail warehouse and the written tables it leaves behind.

A refresh run reads one bronze delivery and, in order, writes the six silver tables, the
wide table, the five history dimensions and the fact table.  Every state is written to its
own folder (``silver/<model>/run-<n>`` and so on) and the next stage reads the written
table back, so lineage never grows across runs, a lost executor loses no state, and the
earlier states stay readable for table-history questions.  Nothing is overwritten in place.

Silver tables are kept in buckets of their key (see :mod:`dimflow.sources.buckets`).  A run writes
its changed rows, and again only those buckets that had rows before; its record points to earlier
runs' folders for all others.  A dimension keeps its open versions apart from the closed ones, which
never change: a merge reads the open ones, and writes these and what it closed.  The wide table is
rebuilt by each run.  The first report on a period writes a copy in order of time, with the range of
each file beside it, so that such reports open only the files that cover their period.

A run's tables count once the run has ended and its record is written under ``records``.  A
later process on the same root reads the records and continues: a recorded run is not repeated,
and one that broke off is done again in folders of its own.

A delivery that proves wrong can be taken out again.  The records then start a new generation,
which repeats those of the runs before it, and the later runs are done again from there.

Reports do not wait for all this: :class:`WarehouseOnDemand` writes a state when it is first asked for,
after the states that it comes from, so a report on one silver table costs the loads of that table.

With ``checks=True`` each stage's data tests run after its write and a failed test ends
that run (tables already written stay); their verdicts are written as a refresh log.
"""

from __future__ import annotations

import datetime as dt
import os
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimflow.functions.time import open_end, ts_lit
from dimflow.operators.history import file_ranges
from dimflow.operators.joins import hot_keys
from dimflow.operators.scd import VALID_TO
from dimflow.operators.sketches import sketch
from dimflow.plans import models
from dimflow.plans.schema import BY_NAME, ENTITIES, LANDING, ORDERS, SCHEDULE, Entity, Run
from dimflow.plans.suites import (
    gold_dimension_suite,
    gold_fact_suite,
    silver_business_suite,
    silver_technical_suite,
)
from dimflow.session import new_work_dir
from dimflow.sources.audit import union_all
from dimflow.sources.buckets import BUCKET, BUCKET_KEYS, bucket_scan, bucket_state, bucket_upsert, part_write
from dimflow.sources.files import table_scan, table_write

#: One row for each folder of an ended run's tables, with its buckets if the table is kept in some,
#: and one without a name for each run taken out.
RECORD = "generation int, run int, passed boolean, name string, location string, buckets array<bigint>"
#: The part of a dimension that holds its open versions; closed ones are in a part for each run.
OPEN = 0
STAGES = ("silver_technical", "silver_business", "gold_dimension", "gold_fact")


_record_row = Row("generation", "run", "passed", "name", "location", "buckets")


class Warehouse:
    """Written warehouse states under ``root`` built from the bronze tables in ``bronze_dir``.

    ``tables`` names other bronze tables than usual for some entities, and ``bucket_keys`` is the
    width of the silver tables' buckets, which stays the same for all runs."""

    def __init__(
        self,
        spark: SparkSession,
        bronze_dir: str,
        root: str,
        schedule: Sequence[Run] = SCHEDULE,
        tables: Mapping[str, str] | None = None,
        bucket_keys: int = BUCKET_KEYS,
    ):
        self.spark = spark
        self.bucket_keys = bucket_keys
        self.bronze_dir = bronze_dir
        self.root = root
        self.schedule = tuple(schedule)
        self.tables = dict(tables or {})
        self.done: dict[int, bool] = {}
        self.dim_runs: dict[str, set[int]] = {}
        self._attempt = uuid.uuid4().hex[:8]
        self._generation = 0
        self._records: list[Row] = []
        self._locations: dict[str, str] = {}
        self._buckets: dict[str, dict[int, str]] = {}
        self._unrecorded: list[str] = []
        self._tables: dict[str, DataFrame] = {}
        self._schemas: dict[str, StructType] = {}
        self._pool: ThreadPoolExecutor | None = None
        self._guard = threading.Lock()
        self._locks: dict[str, threading.RLock] = {}
        self._resume()

    def _resume(self) -> None:
        """Take over the runs that earlier processes recorded."""
        try:
            rows = self.spark.read.schema(RECORD).parquet(os.path.join(self.root, "records", "*")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self._generation = max((row.generation for row in rows), default=0)
        self._take_over([row for row in rows if row.generation == self._generation])

    def _take_over(self, records: Sequence[Row]) -> None:
        """Make these records the warehouse's state."""
        self._records = list(records)
        self.done, self.dim_runs, self._locations, self._buckets, self._tables = {}, {}, {}, {}, {}
        self._unrecorded = []
        for row in records:
            self.done[row.run] = bool(row.passed)
            if row.name is None:
                self.schedule = tuple(r for r in self.schedule if r.number != row.run)
                continue
            if row.buckets is None:
                self._locations[self._path(row.name)] = self._path(row.location)
            else:
                state = self._buckets.setdefault(self._path(row.name), {})
                state.update(dict.fromkeys(row.buckets, self._path(row.location)))
            kind, _, rest = row.name.partition("/")
            if kind == "dim":
                self.dim_runs.setdefault(rest.partition("/")[0], set()).add(row.run)

    def _save(self, records: Sequence[Row], name: str) -> None:
        table = self.spark.createDataFrame(records, RECORD).coalesce(1)
        table_write(table, self._path("records", f"{name}-{self._attempt}"))

    def _record(self, number: int, passed: bool) -> bool:
        """Write that a run has ended, with the tables it wrote; returns ``passed``."""
        inside = len(self._path(""))
        ended = []
        for name in self._unrecorded:
            folders: dict[str, list[int] | None] = {}
            if name in self._buckets:
                for bucket, where in self._buckets[name].items():
                    folders.setdefault(where, []).append(bucket)
            else:
                folders[self._locations[name]] = None
            ended += [
                _record_row(self._generation, number, passed, name[inside:], where[inside:], buckets)
                for where, buckets in folders.items()
            ]
        self._save(ended, f"run-{number}")
        self._records += ended
        self._unrecorded = []
        self.done[number] = passed
        return passed

    def location(self, *parts: str) -> str:
        """The folder of a written table, such as ``location("wide", "run-3")``."""
        return self._locations[self._path(*parts)]

    def _once(self, path: str, make: Callable[[], None]) -> None:
        """Make a table if it is not written yet; whoever asks meanwhile waits for it."""
        with self._guard:
            lock = self._locks.setdefault(path, threading.RLock())
        with lock:
            if path not in self._locations and path not in self._buckets:
                make()

    def _read(self, path: str) -> DataFrame:
        """A written table.  States are immutable once written, so the DataFrame (its file
        listing and schema, not its data) is made once per location; tables this object
        wrote are read with the schema they were written with, skipping footer inference."""
        df = self._tables.get(path)
        if df is None:
            schema, place = self._schemas.get(path), self._locations.get(path, path)
            if path in self._buckets:
                df = bucket_scan(self.spark, self._buckets[path], schema)
            else:
                df = self.spark.read.schema(schema).parquet(place) if schema else table_scan(self.spark, place)
            self._tables[path] = df
        return df

    def _write(self, df: DataFrame, path: str) -> None:
        place = f"{path}-{self._attempt}"
        table_write(df, place)
        self._schemas[path] = df.schema
        self._locations[path] = place
        self._unrecorded.append(path)

    # -------------------------------------------------------------------------- reading
    def bronze(self, entity: Entity | str) -> DataFrame:
        e = BY_NAME[entity] if isinstance(entity, str) else entity
        return self._read(os.path.join(self.bronze_dir, f"{self.tables.get(e.name, e.table)}.parquet"))

    def delivery(self, entity: Entity, run: Run) -> DataFrame:
        return self.bronze(entity).where(F.col("ingest_batch") == run.batch)

    def run(self, number: int) -> Run:
        return next(r for r in self.schedule if r.number == number)

    @property
    def last(self) -> int:
        return self.schedule[-1].number

    def _path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def silver(self, model: str, run: int | None = None) -> DataFrame:
        return self._read(self._path("silver", model, f"run-{run or self.last}"))

    def silver_between(self, model: str, before: int, after: int) -> tuple[DataFrame, DataFrame]:
        """A silver table after two runs, without the buckets that no run in between has written."""
        paths = [self._path("silver", model, f"run-{run}") for run in (before, after)]
        tables = [self._read(path) for path in paths]
        states = [self._buckets[path] for path in paths]
        both = dict(states[0].items() & states[1].items())
        own = [{bucket: at for bucket, at in state.items() if bucket not in both} for state in states]
        return tuple(
            bucket_scan(self.spark, state, table.schema) if state else table.limit(0) for state, table in zip(own, tables)
        )

    def changes(self, model: str, run: int) -> DataFrame:
        """The silver rows that a run wrote: new keys and replaced rows."""
        return self._read(self._path("changes", model, f"run-{run}"))

    def wide(self, run: int | None = None) -> DataFrame:
        return self._read(self._path("wide", f"run-{run or self.last}"))

    def wide_rows(self, run: int | None = None) -> DataFrame:
        """The wide table for readers that go through it once and use some of its columns."""
        return self.wide(run)

    def wide_between(self, start: str, end: str | None = None, run: int | None = None) -> DataFrame:
        """The wide rows in files that may have orders from ``start`` on and before ``end``.  Only
        the names of these files are collected."""
        number = run or self.last
        path = self._path("wide-ranges", f"run-{number}")
        self._once(path, partial(self._write_in_time, number))
        ranges = self._read(path).where(F.col("greatest") >= ts_lit(start))
        files = (ranges.where(F.col("least") < ts_lit(end)) if end else ranges).select("file_path").collect()
        wide = self._read(self._path("wide-in-time", f"run-{number}"))
        return self.spark.read.schema(wide.schema).parquet(*[f.file_path for f in files]) if files else wide.limit(0)

    def dim(self, model: str, run: int | None = None) -> DataFrame:
        run = run or self.last
        written = sorted(r for r in self.dim_runs.get(model, set()) if r <= run)
        return self._read(self._path("dim", model, f"run-{written[-1]}"))

    def fact(self, run: int | None = None) -> DataFrame:
        return self._read(self._path("fact", f"run-{run or self.last}"))

    def silvers(self, run: int | None = None) -> dict[str, DataFrame]:
        return {e.name: self.silver(e.name, run) for e in ENTITIES}

    def dims(
        self, run: int | None = None, entities: Sequence[Entity] = models.DIMENSION_ENTITIES
    ) -> dict[str, DataFrame]:
        return {e.name: self.dim(e.name, run) for e in entities}

    def check_log(self) -> DataFrame:
        """Every test verdict the gated refresh wrote (one folder per run and stage)."""
        inside = self._path("checks", "")
        return self.spark.read.parquet(*[at for name, at in self._locations.items() if name.startswith(inside)])

    # -------------------------------------------------------------------------- writing
    def _previous(self, number: int) -> int | None:
        earlier = [r.number for r in self.schedule if r.number < number]
        return earlier[-1] if earlier else None

    def refresh(self, number: int, checks: bool = False) -> bool:
        """Run one scheduled refresh; returns False when a failed test stopped it.  A run that
        has ended before is not repeated."""
        if number in self.done:
            return self.done[number]
        return self._record(number, self._refresh(number, checks))

    def back_out(self, number: int, checks: bool = False) -> "Warehouse":
        """Take a run out, as if its delivery had never arrived.

        Every table returns to its state before the run, and the later runs that had ended are
        done again, judged against the watermarks that are left.  A run taken out stays out:
        doing it twice changes nothing more.  No written table is deleted."""
        if number not in {r.number for r in self.schedule}:
            return self
        again = [r.number for r in self.schedule if r.number > number and r.number in self.done]
        kept = [row for row in self._records if row.run < number or row.name is None]
        self._generation += 1
        self._attempt = uuid.uuid4().hex[:8]
        kept = [_record_row(self._generation, *row[1:]) for row in kept]
        kept.append(_record_row(self._generation, number, None, None, None, None))
        self._save(kept, f"without-{number}")
        self._take_over(kept)
        for later in again:
            self.refresh(later, checks)
        return self

    def _refresh(self, number: int, checks: bool) -> bool:
        run = self.run(number)
        prev = self._previous(number)
        self._run_all([partial(self._load_silver, e, run, prev) for e in ENTITIES])
        if checks and not self._gate(number, "silver_technical", silver_technical_suite(self.silvers(number))):
            return False

        wide_job = partial(self._write_wide, number)
        dim_jobs = [partial(self._merge_dim, e, number, prev) for e in models.SILVER_DIMENSIONS]
        if checks:
            wide_job()
            if not self._gate(number, "silver_business", silver_business_suite(self.wide(number))):
                return False
            self._run_all(dim_jobs)
        else:
            # Without tests in between, the wide table and the four dimensions staged from
            # silver are independent and are written together.
            self._run_all([wide_job, *dim_jobs])
        self._merge_dim(ORDERS, number, prev)
        for entity in models.DIMENSION_ENTITIES:
            self.dim_runs.setdefault(entity.name, set()).add(number)
        if checks and not self._gate(number, "gold_dimension", gold_dimension_suite(self.dim("customers", number))):
            return False

        self._write_fact(number)
        return not checks or self._gate(
            number,
            "gold_fact",
            gold_fact_suite(self.fact(number), self.wide(number), self.dims(number), self.lookup_hot_keys()),
        )

    def _load_silver(self, entity: Entity, run: Run, prev: int | None) -> None:
        """One incremental load: only buckets with changed keys are written."""
        target = self.silver(entity.name, prev) if prev is not None else None
        changes = models.silver_changes(self.delivery(entity, run), target, entity, run.run_ts)
        changed, loaded = (self._path(kind, entity.name, f"run-{run.number}") for kind in ("changes", "silver"))
        current = self._buckets[self._path("silver", entity.name, f"run-{prev}")] if prev is not None else None
        places = [f"{path}-{self._attempt}" for path in (changed, loaded)]
        states = bucket_upsert(current, changes, entity.key, *places, width=self.bucket_keys)
        for path, state in zip((changed, loaded), states):
            self._schemas[path] = changes.schema
            self._buckets[path] = state
            self._unrecorded.append(path)

    def _joined_wide(self, number: int) -> DataFrame:
        return models.order_wide_table(
            *[self.silver(e.name, number) for e in models.WIDE_ENTITIES],
            self.run(number).run_ts,
            hot_customers=self.hot_keys("orders", "customer_id"),
            hot_products=self.hot_keys("order_items", "product_id"),
        )

    def _write_wide(self, number: int) -> None:
        self._write(self._joined_wide(number), self._path("wide", f"run-{number}"))

    def _write_in_time(self, number: int) -> None:
        """A copy of the wide table in files that follow one another in time, and the range of each."""
        path = self._path("wide-in-time", f"run-{number}")
        self._write(self.wide_rows(number).repartitionByRange("order_timestamp"), path)
        self._write(file_ranges(self._read(path), "order_timestamp"), self._path("wide-ranges", f"run-{number}"))

    def _write_fact(self, number: int) -> None:
        d = self.dims(number, models.LOOKED_UP)
        fact = models.fact_orders(self.wide_rows(number), d["customers"], d["products"], d["stores"], self.lookup_hot_keys())
        self._write(fact, self._path("fact", f"run-{number}"))

    def hot_keys(self, model: str, column: str) -> DataFrame:
        """Hot values of a join key, found once per warehouse from every bronze delivery of
        ``model`` and kept as a tiny written table (at most 1 / fraction rows).  Salting a
        key that is hot in only some runs costs a few repeated dimension rows, nothing more."""
        path = self._path("hot", f"{model}-{column}")
        self._once(path, lambda: self._write(hot_keys(self.bronze(model), column, models.HOT_KEY_FRACTION), path))
        return self._read(path)

    def load_sketches(self, model: str, run: int) -> DataFrame:
        """Sketches of the ids in the rows that a run wrote to a silver table, made once and kept."""
        path = self._path("sketches", model, f"run-{run}")
        self._once(path, lambda: self._write(sketch(self.changes(model, run), BY_NAME[model].ids), path))
        return self._read(path)

    def lookup_hot_keys(self) -> dict[str, DataFrame]:
        """Hot values of the fact's three lookup keys, from the tables of :meth:`hot_keys`."""
        columns = {"customer_id": "orders", "product_id": "order_items", "store_id": "orders"}
        return {column: self.hot_keys(model, column) for column, model in columns.items()}

    def _merge_dim(self, entity: Entity, number: int, prev: int | None) -> None:
        """Bring one history dimension up to date after run ``number``."""
        run = self.run(number)
        source = self.wide_rows(number) if entity is ORDERS else self.silver(entity.name, number)
        merged_before = sorted(self.dim_runs.get(entity.name, set()))
        state, previous = {}, None
        if merged_before:
            state = self._buckets[self._path("dim", entity.name, f"run-{max(r for r in merged_before if r <= prev)}")]
            previous = self.dim(entity.name, prev)
            previous = bucket_scan(self.spark, {OPEN: state[OPEN]}, previous.schema) if OPEN in state else previous.limit(0)
            # Only silver rows written since the dimension's last merge can open a version;
            # older rows already opened theirs (or were rejected) then.  The filter comes before
            # an order's rows are reduced to one, so that it reaches the scan.
            since = ts_lit(self.run(merged_before[-1]).run_ts)
            processed_at = "order_processed_at" if entity is ORDERS else "processed_at"
            source = source.where(F.col(processed_at) > since)
        staged = models.stage_orders(source) if entity is ORDERS else models.stage_dimension(source, entity)
        merged = models.merge_dimension(previous, staged, entity, run.run_ts)
        path = self._path("dim", entity.name, f"run-{number}")
        place = f"{path}-{self._attempt}"
        part = F.when(F.col(VALID_TO) == open_end(), OPEN).otherwise(number).alias(BUCKET)
        written = bucket_state(part_write(merged.select("*", part), place), place)
        self._schemas[path] = merged.schema
        self._buckets[path] = {closed: where for closed, where in state.items() if closed != OPEN} | written
        self._unrecorded.append(path)

    def _run_all(self, tasks: Sequence[Callable[[], None]]) -> None:
        """Builds and writes independent tables of one stage as concurrent Spark jobs, so
        small tables share the cluster instead of queueing behind each other (and their
        plans are analysed in parallel too)."""
        if self._pool is None:
            self._pool = ThreadPoolExecutor(max_workers=8, thread_name_prefix="dimflow-write")

        for future in [self._pool.submit(task) for task in tasks]:
            future.result()

    def _gate(self, number: int, stage: str, suite: DataFrame) -> bool:
        """Write a stage's test verdicts to the refresh log; True when none failed.  Only the
        tiny verdict table is read back to decide."""
        if "model" in suite.columns:
            name = F.concat_ws(".", "model", "column_name", "test")
        else:
            name = F.col("test")
        log = suite.select(
            F.lit(number).cast("int").alias("run"),
            F.lit(stage).alias("stage"),
            name.alias("test_name"),
            F.col("violations").cast("bigint").alias("violations"),
            F.col("status"),
        )
        path = self._path("checks", f"run-{number}-{STAGES.index(stage)}-{stage}")
        self._write(log, path)
        failed = self._read(path).where(F.col("status") == "fail").limit(1).count()
        return failed == 0

    def build(self, checks: bool = False) -> "Warehouse":
        try:
            for run in self.schedule:
                self.refresh(run.number, checks=checks)
        finally:
            if self._pool is not None:
                self._pool.shutdown()
                self._pool = None
        return self


class WarehouseOnDemand(Warehouse):
    """A warehouse that writes each state when it is first asked for, by the same steps.

    It runs no tests and keeps no records: its states serve one session."""

    def _read(self, path: str) -> DataFrame:
        self._provide(path)
        return super()._read(path)

    def location(self, *parts: str) -> str:
        self._provide(self._path(*parts))
        return super().location(*parts)

    def dim(self, model: str, run: int | None = None) -> DataFrame:
        return self._read(self._path("dim", model, f"run-{run or self.last}"))

    def wide_rows(self, run: int | None = None) -> DataFrame:
        """The wide table as written, if it is; else joined as it is read, so that only the columns in
        use are moved."""
        number = run or self.last
        if self._path("wide", f"run-{number}") in self._locations:
            return self.wide(number)
        self._run_all([partial(self.silver, e.name, number) for e in models.WIDE_ENTITIES])
        return self._joined_wide(number)

    def _provide(self, path: str) -> None:
        """Write the table at ``path`` if it is one that a refresh run writes."""
        inside = self._path("")
        if path in self._locations or path in self._buckets or not path.startswith(inside):
            return
        kind, *model, state = path[len(inside):].split("/")
        if kind in ("silver", "changes"):
            self._once(self._path("silver", *model, state), partial(self._provide_silver, BY_NAME[model[0]], _run_of(state)))
        elif kind == "wide":
            self._once(path, partial(self._provide_wide, _run_of(state)))
        elif kind == "dim":
            self._once(path, partial(self._provide_dim, BY_NAME[model[0]], _run_of(state)))
        elif kind == "fact":
            self._once(path, partial(self._provide_fact, _run_of(state)))

    def _provide_silver(self, entity: Entity, number: int) -> None:
        self._load_silver(entity, self.run(number), self._previous(number))

    def _provide_wide(self, number: int) -> None:
        self._run_all([partial(self.silver, e.name, number) for e in models.WIDE_ENTITIES])
        self._write_wide(number)

    def _provide_dim(self, entity: Entity, number: int) -> None:
        prev = self._previous(number)
        if prev is not None:
            self.dim(entity.name, prev)
        self._merge_dim(entity, number, prev)
        self.dim_runs.setdefault(entity.name, set()).add(number)

    def _provide_fact(self, number: int) -> None:
        self._run_all([partial(self.wide_rows, number), *[partial(self.dim, e.name, number) for e in models.LOOKED_UP]])
        self._write_fact(number)

    def silvers(self, run: int | None = None) -> dict[str, DataFrame]:
        self._run_all([partial(self.silver, e.name, run) for e in ENTITIES])
        return super().silvers(run)

    def dims(
        self, run: int | None = None, entities: Sequence[Entity] = models.DIMENSION_ENTITIES
    ) -> dict[str, DataFrame]:
        self._run_all([partial(self.dim, e.name, run) for e in entities])
        return super().dims(run, entities)

    def _run_all(self, tasks: Sequence[Callable[[], object]]) -> None:
        # A task may wait for others that it starts itself, so they share no pool.
        with ThreadPoolExecutor(max_workers=len(tasks), thread_name_prefix="dimflow-write") as pool:
            for future in [pool.submit(task) for task in tasks]:
                future.result()


def _run_of(state: str) -> int:
    return int(state.removeprefix("run-"))


def delivery_schedule(spark: SparkSession, bronze_dir: str) -> tuple[Run, ...]:
    """One run for each delivery found in any bronze table, in order, numbered as the delivery.

    A run takes place at the midnight after its delivery landed, and later than the run before."""
    landed = union_all(
        [table_scan(spark, os.path.join(bronze_dir, f"{e.table}.parquet")).select(*LANDING) for e in ENTITIES]
    )
    # One row for each delivery.
    found = landed.groupBy("ingest_batch").agg(F.max("ingested_at").alias("at")).orderBy("ingest_batch").collect()
    runs, last = [], dt.datetime.min
    for batch, at in found:
        midnight = dt.datetime.combine(at.date() + dt.timedelta(days=1), dt.time())
        last = max(midnight, last + dt.timedelta(seconds=1))
        runs.append(Run(batch, batch, str(last)))
    return tuple(runs)


def _bronze_state(spark: SparkSession, bronze_dir: str, tables: Mapping[str, str]) -> tuple:
    """Names, sizes and change times of the bronze files, to notice that they were replaced."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for entity in ENTITIES:
        path = hadoop.Path(f"{bronze_dir}/{tables.get(entity.name, entity.table)}.parquet")
        for file in path.getFileSystem(settings).listStatus(path):
            found.append((str(file.getPath()), file.getLen(), file.getModificationTime()))
    return tuple(sorted(found))


_BUILT: dict[tuple, Warehouse] = {}
_LOCK = threading.Lock()


def retail_warehouse(
    spark: SparkSession, bronze_dir: str, checks: bool = False, tables: Mapping[str, str] | None = None
) -> Warehouse:
    """The warehouse of ``bronze_dir`` under the full refresh schedule, shared by every report of
    a session: each state is written once, when a report first needs it.  With ``checks`` the
    gated refresh is run as a whole.  Changed bronze files give a new warehouse.  ``tables`` names
    other bronze tables for some entities."""
    key = (spark.sparkContext.applicationId, _bronze_state(spark, bronze_dir, tables or {}), checks)
    with _LOCK:
        wh = _BUILT.get(key)
        if wh is None:
            root = new_work_dir(spark, "refresh-gated" if checks else "warehouse")
            if checks:
                wh = Warehouse(spark, bronze_dir, root, tables=tables).build(checks=True)
            else:
                wh = WarehouseOnDemand(spark, bronze_dir, root, tables=tables)
            _BUILT[key] = wh
        return wh
