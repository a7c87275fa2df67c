"""Projection with prefixes, row-count audits and freshness verdicts (made-up rows)."""

from __future__ import annotations

import pytest
from dimflow.operators.joins import project_rename
from dimflow.session import new_work_dir
from dimflow.sources.files import csv_load, csv_write, load_row_counts
from rows import frame


def test_project_rename_prefixes_all_but_kept(spark):
    df = frame(spark, "customer_id bigint, city string, country string", [(1, "c", "k")])
    out = project_rename(df, ["customer_id", "city"], prefix="customer_", keep=["customer_id"])
    assert out.columns == ["customer_id", "customer_city"]


def test_row_counts_with_expectations(spark):
    a = frame(spark, "id bigint", [(1,), (2,)])
    b = frame(spark, "id bigint", [(1,)])
    got = {r.table_name: (r.row_count, r.expected, r.matches) for r in load_row_counts({"a": a, "b": b}, {"a": 2, "b": 3}).collect()}
    assert got == {"a": (2, 2, True), "b": (1, 3, False)}


def test_csv_files_stay_small_enough_for_one_task(spark):
    rows = [(i, f'made "up",\ntext {i}') for i in range(25)]
    place = f"{new_work_dir(spark, 'csv-test')}/t.csv"
    csv_write(frame(spark, "id bigint, v string", rows).coalesce(1), place, rows_per_file=10)
    back = csv_load(spark, place, "id bigint, v string")
    assert len(back.inputFiles()) == 3
    assert sorted(map(tuple, back.collect())) == rows
