"""Closed days: once each, whatever the order and the cuts of the two streams."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from builders import UTC, frames, ticket
from compare import spark_rows
from daybook.session import new_work_dir
from daybook.sources.schemas import SALE_VOIDS
from daybook.streaming import closing

D = dt.date(2024, 3, 4)


def _at(day, hour=15):
    return dt.datetime(2024, 3, 4, hour, tzinfo=UTC) + dt.timedelta(days=day)


def _days(*days):
    return [D + dt.timedelta(days=day) for day in days]


def _made_up(seed):
    """Sales stored up to a week late, some twice, and voids of known and unknown sales."""
    rng = random.Random(seed)
    sales = []
    for i in range(1, 160):
        day = rng.randrange(12)
        stored = None if rng.random() < 0.05 else _at(day + rng.choice([0, 0, 0, 1, 7]), rng.choice([4, 15]))
        sales.append(ticket(i, 1, rng.randrange(1, 5), 1500, D + dt.timedelta(days=day), created=_at(day)))
        sales[-1] = (*sales[-1][:7], stored, *sales[-1][8:])
    sales += rng.sample(sales, 20)
    voids = [(i, rng.randrange(1, 200), None, _at(rng.randrange(-1, 22)), None) for i in range(60)]
    return sales, voids


def _plain(sales, voids):
    first = {}
    for _, sale_id, _, at, _ in voids:
        first[sale_id] = min(at, first.get(sale_id, at))
    local = lambda at: (at - dt.timedelta(hours=5)).date()
    found = {}
    for sale_id, _, quantity, _, total, day, _, stored, *_ in set(sales):
        booked = max(day, local(stored)) if stored else day
        void = local(first[sale_id]) if sale_id in first else None
        if void is None or void > booked:
            for at, figures in ((booked, (1, 0, quantity, total)), (void, (0, 1, -quantity, -total))):
                if at:
                    found[day, at] = tuple(map(sum, zip(found.get((day, at), (0, 0, 0, 0)), figures)))
    return found


def _land(spark, rows, time_column, schema, folder, files):
    """The rows in order of arrival, dealt out to files in that order."""
    rows = sorted(rows, key=lambda row: (row[time_column] is not None, row[time_column]))
    for n in range(files):
        part = spark.createDataFrame(rows[len(rows) * n // files:len(rows) * (n + 1) // files], schema)
        part.coalesce(1).write.parquet(f"{folder}/{n}")
        for name in os.listdir(f"{folder}/{n}"):
            os.utime(f"{folder}/{n}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))


def _booked(spark, store):
    closings, corrections = spark_rows(closing.read_closings(spark, store)), spark_rows(closing.read_corrections(spark, store))
    assert all(r["sale_date"] == r["booked_day"] for r in closings)
    assert all(r["sale_date"] < r["booked_day"] for r in corrections)
    rows = closings + corrections
    found = {(r["sale_date"], r["booked_day"]): tuple(list(r.values())[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("sale_files, void_files", [(1, 1), (4, 2), (2, 5)])
def test_cuts_of_the_streams_change_nothing(spark, sale_files, void_files):
    sales, voids = _made_up(1)
    work = new_work_dir(spark, "test_closing")
    schema = frames(spark)[1].schema
    _land(spark, sales, 7, schema, f"{work}/t", sale_files)
    _land(spark, voids, 3, SALE_VOIDS, f"{work}/v", void_files)
    run = lambda: closing.run_close_days(spark, f"{work}/t/*", f"{work}/v/*", f"{work}/store", f"{work}/log", 1)
    run()
    early = _booked(spark, f"{work}/store")
    # As if the job had stopped before it could note the last batch as done.
    last = max(name for name in os.listdir(f"{work}/log/commits") if name.isdigit())
    for name in (last, f".{last}.crc"):
        os.remove(f"{work}/log/commits/{name}")
    run()
    assert _booked(spark, f"{work}/store") == early
    closing.close_days(spark, f"{work}/store")
    closing.close_days(spark, f"{work}/store")
    found = _booked(spark, f"{work}/store")
    assert found == _plain(sales, voids)
    assert early.items() <= found.items()


def test_a_void_before_its_sale_and_rows_for_a_closed_day(spark):
    work = new_work_dir(spark, "test_closing_late")
    schema = frames(spark)[1].schema
    sale = lambda i, day, stored: ticket(i, 1, 1, 1500, D + dt.timedelta(days=day), created=_at(stored))
    _land(spark, [sale(1, 0, 0), sale(2, 3, 3)], 7, schema, f"{work}/t/a", 1)
    _land(spark, [(1, 5, None, _at(0), None), (2, 99, None, _at(3), None)], 3, SALE_VOIDS, f"{work}/v/a", 1)
    closing.run_close_days(spark, f"{work}/t/*/*", f"{work}/v/*/*", f"{work}/store", f"{work}/log")
    [first] = _days(0)
    assert _booked(spark, f"{work}/store") == {(first, first): (1, 0, 1, 1500)}
    # Sale 5 was voided before it came; sale 6 belongs to a closed day and comes out of order.
    _land(spark, [sale(5, 1, 4), sale(6, 0, 0)], 7, schema, f"{work}/t/b", 1)
    closing.run_close_days(spark, f"{work}/t/*/*", f"{work}/v/*/*", f"{work}/store", f"{work}/log")
    closing.close_days(spark, f"{work}/store")
    third = D + dt.timedelta(days=3)
    assert _booked(spark, f"{work}/store") == {(first, first): (1, 0, 1, 1500), (third, third): (1, 0, 1, 1500),
                                               (first, third): (1, 0, 1, 1500)}
