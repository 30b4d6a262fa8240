"""Small hand-built tables with the declared schemas, for boundary tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from daybook.sources.schemas import EXPENSES, PRODUCTS, SALE_REQUESTS, TICKETS

UTC = dt.timezone.utc


def money(value) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"))


def product(pid, name, price=5000, category="Cafés", active=True):
    created = dt.datetime(2023, 1, 1, 8, 0)
    return (pid, name, money(price), category, active, created, created)


def ticket(sid, pid, qty, unit_price, day, hour=8, minute=0, total=None, created=None,
           recorded_by="Sistema", notes=None):
    sale_ts = dt.datetime(day.year, day.month, day.day, hour, minute)
    total = money(total if total is not None else round(qty * unit_price))
    created = created if created is not None else (sale_ts + dt.timedelta(hours=5, seconds=3)
                                                   ).replace(tzinfo=UTC)
    return (sid, pid, qty, money(unit_price), total, day, sale_ts, created, recorded_by, notes)


def expense(eid, amount, day, active=True, concept="Arriendo", category="Arriendo"):
    ts = dt.datetime(day.year, day.month, day.day, 9, 0)
    return (eid, concept, money(amount), "", category, day, ts, active,
            (ts + dt.timedelta(hours=5)).replace(tzinfo=UTC), "Sistema")


def request(rid, pid, qty, requested, received=None):
    received = received or requested + dt.timedelta(seconds=1)
    return (rid, pid, qty, requested, received, "Sistema", None)


def frames(spark, products=(), tickets=(), expenses=(), requests=()):
    return (spark.createDataFrame(list(products), PRODUCTS),
            spark.createDataFrame(list(tickets), TICKETS),
            spark.createDataFrame(list(expenses), EXPENSES),
            spark.createDataFrame(list(requests), SALE_REQUESTS))
