"""The command line lists every job and runs one."""

from __future__ import annotations

from conftest import data_dir
from daybook.__main__ import job_names, main
from daybook.session import new_work_dir


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "daily_ledger" in listed and "report_date" not in listed and listed == job_names()
    assert len(listed) >= 60


def test_runs_a_job_to_a_folder(spark):
    out = new_work_dir(spark, "test_cli")
    assert main(["daily_trend", data_dir("sf0.01"), "--out", out, "--format", "json"]) == 0
    assert spark.read.json(out).count() >= 1


def test_drains_a_landing_folder(spark):
    import datetime as dt

    from builders import frames, ticket
    from daybook.streaming import tickets as ts
    work = new_work_dir(spark, "test_cli_stream")
    day = dt.date(2024, 3, 4)
    rows = [ticket(1, 1, 2, 1500, day), ticket(1, 1, 2, 1500, day), ticket(2, 3, 1, 900, day)]
    frames(spark, tickets=rows)[1].write.parquet(f"{work}/landing")
    assert main(["stream", "daily_stats", "--source", f"{work}/landing", "--store", f"{work}/store",
                 "--checkpoint", f"{work}/ckpt"]) == 0
    row = ts.read_daily_stats(spark, f"{work}/store").first()
    assert (row["transactions"], row["units"], row["distinct_products"]) == (2, 3, 2)
