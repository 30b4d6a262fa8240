"""Change sets against a one-request-at-a-time replay of the same requests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from builders import money, product, ticket
from conftest import data_dir
from daybook.operators import unique_names
from daybook.plans import changes
from daybook.sources import Tables
from daybook.sources.schemas import PRODUCT_CHANGES, PRODUCTS, TICKETS
from replay import replay_expenses, replay_products, replay_voids

UTC = dt.timezone.utc


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_catalog_changes_match_replay(spark, data):
    t = Tables.load(spark, data_dir(data))
    prods, reqs = _rows(t.products), _rows(t.product_changes)
    sold = {r[0] for r in t.tickets.select("product_id").distinct().collect()}
    state, reasons = replay_products(prods, reqs, sold, max(p["product_id"] for p in prods))
    got = {r["change_id"]: r["reason"] for r in _rows(changes.product_change_outcomes(t.products, t.product_changes, t.tickets))}
    assert got == reasons
    snap = {r["product_id"]: r for r in _rows(changes.apply_product_changes(t.products, t.product_changes, t.tickets))}
    assert set(snap) == set(state)
    for pid, row in snap.items():
        for col in ("name", "price", "category", "active", "created_at", "updated_at"):
            assert row[col] == state[pid][col], (pid, col)
    names = [r["name"] for r in snap.values()]
    assert len(names) == len(set(names))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_expense_changes_match_replay(spark, data):
    t = Tables.load(spark, data_dir(data))
    exps, reqs = _rows(t.expenses), _rows(t.expense_changes)
    state, reasons = replay_expenses(exps, reqs, max(e["expense_id"] for e in exps))
    got = {r["change_id"]: r["reason"] for r in _rows(changes.expense_change_outcomes(t.expenses, t.expense_changes))}
    assert got == reasons
    table = {r["expense_id"]: r for r in _rows(changes.apply_expense_changes(t.expenses, t.expense_changes))}
    assert set(table) == set(state)
    for eid, row in table.items():
        for col in ("concept", "amount", "description", "category", "expense_date", "expense_ts",
                    "active", "recorded_by", "origin_change_id"):
            assert row[col] == state[eid][col], (eid, col)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_sale_voids_match_replay(spark, data):
    t = Tables.load(spark, data_dir(data))
    expected = replay_voids(_rows(t.sale_voids), _rows(t.tickets.select("sale_id")))
    outcomes = changes.sale_void_outcomes(t.sale_voids, t.tickets, t.products)
    got = {r["void_id"]: r for r in _rows(outcomes)}
    assert {k: v["status"] for k, v in got.items()} == expected
    deleted = {v["sale_id"] for v in got.values() if v["status"] == "deleted"}
    assert all(v["product_id"] is not None for v in got.values() if v["status"] == "deleted")
    remaining = changes.remaining_tickets(t.tickets, outcomes)
    left = {r[0] for r in remaining.select("sale_id").distinct().collect()}
    before = {r[0] for r in t.tickets.select("sale_id").distinct().collect()}
    assert left == before - deleted


def _change(cid, op, pid, name, price, minute):
    return (cid, op, pid, name, price, None, dt.datetime(2024, 1, 1, 12, minute, tzinfo=UTC))


def test_renames_and_hard_deletes_free_names(spark):
    prods = [product(1, "Tinto"), product(2, "Aromática"), product(3, "Pandebono")]
    # Made-up requests: a chain where each outcome depends on an earlier one.
    reqs = [
        _change(1, "create", None, "Tinto", "3000", 1),        # clash with product 1
        _change(2, "update", 1, "Tinto Grande", "3500", 2),    # frees 'Tinto'
        _change(3, "create", None, " Tinto ", "3000.5", 3),    # now free; price rounds to 3001
        _change(4, "update", 2, "Tinto Grande", "4000", 4),    # clash with product 1's new name
        _change(5, "delete", 3, None, None, 5),                # no tickets: removed
        _change(6, "update", 2, "Pandebono", "4000", 6),       # freed by the removal
        _change(7, "update", 3, "Otro", "4000", 7),            # product 3 is gone
        _change(8, "create", None, "tinto", "abc", 8),         # unparsable price
        _change(9, "create", None, "Nuevo", "999.4", 9),       # below minimum
        _change(10, "create", None, "Caro", "50000.5", 10),    # rounds above maximum
    ]
    p = spark.createDataFrame(prods, "product_id bigint, name string, price decimal(10,2), category string, "
                                     "active boolean, created_at timestamp_ntz, updated_at timestamp_ntz")
    c = spark.createDataFrame(reqs, PRODUCT_CHANGES)
    t = spark.createDataFrame([ticket(1, 1, 1, 3000, dt.date(2023, 6, 1))],
                              "sale_id bigint, product_id bigint, quantity int, unit_price decimal(10,2), "
                              "total decimal(10,2), sale_date date, sale_ts timestamp_ntz, created_at timestamp, "
                              "recorded_by string, notes string")
    got = {r["change_id"]: r["reason"] for r in _rows(changes.product_change_outcomes(p, c, t))}
    assert got == {1: "duplicate_name", 2: None, 3: None, 4: "duplicate_name", 5: None, 6: None,
                   7: "not_found", 8: "missing_fields", 9: "price_below_min", 10: "price_above_max"}
    snap = {r["name"]: r for r in _rows(changes.apply_product_changes(p, c, t))}
    assert set(snap) == {"Tinto Grande", "Tinto", "Pandebono"}
    assert snap["Tinto"]["price"] == money(3001) and snap["Pandebono"]["product_id"] == 2


def _reasons(spark, prods, reqs, sold=()):
    """Outcomes of made-up requests by the job and by the replay."""
    frames = (spark.createDataFrame(prods, PRODUCTS), spark.createDataFrame(reqs, PRODUCT_CHANGES),
              spark.createDataFrame([ticket(i, pid, 1, 3000, dt.date(2023, 6, 1)) for i, pid in enumerate(sold)], TICKETS))
    _, expected = replay_products(_rows(frames[0]), _rows(frames[1]), set(sold), max(p[0] for p in prods))
    return {r["change_id"]: r["reason"] for r in _rows(changes.product_change_outcomes(*frames))}, expected


def test_a_chain_of_renames_that_wait_for_each_other_takes_few_rounds(spark, monkeypatch):
    steps = []
    for name in ("_judged", "_linked_twice_as_far"):
        step = getattr(unique_names, name)
        monkeypatch.setattr(unique_names, name, lambda *a, name=name, step=step: steps.append(name) or step(*a))
    for taken in (False, True):
        steps.clear()
        prods = [product(i, f"Pan {i}") for i in range(1, 502)]
        # Each product takes the name that the one before has just given up.
        first = "Pan 501" if taken else "Pan 0"
        reqs = [(i, "update", i, first if i == 1 else f"Pan {i - 1}", "3000", None,
                 dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=i)) for i in range(1, 501)]
        got, expected = _reasons(spark, prods, reqs)
        assert got == expected
        assert set(got.values()) == ({"duplicate_name"} if taken else {None})
        assert len(steps) < 15, steps


@pytest.mark.parametrize("seed", range(4))
def test_crowded_names_match_replay(spark, seed):
    rng = random.Random(seed)
    names = [f"Pan {i}" for i in range(12)]
    prods = [product(i, name, active=rng.random() < 0.9) for i, name in enumerate(names[:9], 1)]
    reqs = [(i, op, None if op == "create" else rng.randrange(1, 11), rng.choice(names), "3000", None,
             dt.datetime(2024, 1, 1, 12, rng.randrange(60), tzinfo=UTC))
            for i in range(1, 150) for op in [rng.choices(["create", "update", "delete"], [3, 12, 1])[0]]]
    got, expected = _reasons(spark, prods, reqs, sold=(1, 2, 3, 4))
    assert got == expected
