"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import contextlib
import io
import os

from dimflow.__main__ import available_jobs, main
from dimflow.session import new_work_dir


def test_lists_every_job():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        assert main(["--list"]) == 0
    listed = {line.split()[0] for line in out.getvalue().splitlines() if line.strip()}
    assert {"fact_orders", "customer_sales", "warehouse_refresh", "cdc_apply"} <= listed
    assert listed == set(available_jobs())


def test_runs_a_job_into_a_new_folder(spark, tiny):
    target = os.path.join(new_work_dir(spark, "cli-test"), "grain")
    assert main(["grain_profile", tiny, "--out", target]) == 0
    row = spark.read.parquet(target).first()
    assert row.total_rows >= row.distinct_items
