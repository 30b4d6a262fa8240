"""Sequential replays of change requests, one request at a time, in plain Python.

They state the ordered-application rules as directly as possible and serve as
the brute-force reference for the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import decimal
import re
import unicodedata

_WS = re.compile(r"^\s+|\s+$", re.UNICODE)


def trim(text):
    return None if text is None else _WS.sub("", text)


def parse(text):
    t = trim(text)
    if t is None or t == "":
        return None
    try:
        value = decimal.Decimal(t)
    except decimal.InvalidOperation:
        return None
    return value if value.is_finite() else None


def round_half_up(value):
    return value.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)


def local(ts):
    """Local (UTC-5) wall time of an aware or UTC-naive instant."""
    if ts is None:
        return None
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts - dt.timedelta(hours=5)


def _ordered(rows):
    return sorted(rows, key=lambda r: (r["requested_at"], r["change_id"]))


def replay_products(products, changes, sold_ids, max_id):
    """Catalog after the changes and the reason (None = applied) of every change."""
    state = {p["product_id"]: dict(p) for p in products}
    reasons = {}
    for c in _ordered(changes):
        op, pid = c["op"], c["product_id"]
        if op in ("create", "update"):
            name, price = trim(c["name"]), parse(c["price"])
            if not name or price is None or price == 0:
                reasons[c["change_id"]] = "missing_fields"
                continue
            if price < 1000:
                reasons[c["change_id"]] = "price_below_min"
                continue
            rounded = round_half_up(price)
            if rounded > 50000:
                reasons[c["change_id"]] = "price_above_max"
                continue
            if op == "update" and (pid not in state or not state[pid]["active"]):
                reasons[c["change_id"]] = "not_found"
                continue
            me = pid if op == "update" else None
            if any(p["name"] == name and k != me for k, p in state.items()):
                reasons[c["change_id"]] = "duplicate_name"
                continue
            when = local(c["requested_at"])
            if op == "update":
                state[pid].update(name=name, price=rounded, updated_at=when)
            else:
                new_id = max_id + c["change_id"]
                state[new_id] = dict(product_id=new_id, name=name, price=rounded,
                                     category=c["category"] if c["category"] is not None else "General",
                                     active=True, created_at=when, updated_at=when)
            reasons[c["change_id"]] = None
        elif op == "delete":
            if pid not in state:
                reasons[c["change_id"]] = "not_found"
            elif pid in sold_ids:
                if state[pid]["active"]:
                    state[pid].update(active=False, updated_at=local(c["requested_at"]))
                    reasons[c["change_id"]] = None
                else:
                    reasons[c["change_id"]] = "not_found"
            else:
                del state[pid]
                reasons[c["change_id"]] = None
        else:
            reasons[c["change_id"]] = "unsupported_op"
    return state, reasons


def replay_expenses(expenses, changes, max_id):
    """Expense table after the changes and the reason of every change."""
    state = {e["expense_id"]: dict(e, origin_change_id=None) for e in expenses}
    reasons = {}
    for c in _ordered(changes):
        op, eid = c["op"], c["expense_id"]
        if op in ("create", "update"):
            concept, amount = trim(c["concept"]), parse(c["amount"])
            if not concept or amount is None or amount == 0:
                reasons[c["change_id"]] = "missing_fields"
                continue
            rounded = round_half_up(amount)
            if amount < 0 or amount > 1000000:
                reasons[c["change_id"]] = "amount_range"
                continue
            description = trim(c["description"]) or ""
            if op == "update":
                if eid not in state or not state[eid]["active"]:
                    reasons[c["change_id"]] = "not_found"
                    continue
                state[eid].update(concept=concept, amount=rounded, description=description)
            else:
                when = local(c["requested_at"])
                new_id = max_id + c["change_id"]
                state[new_id] = dict(
                    expense_id=new_id, concept=concept, amount=rounded, description=description,
                    category=c["category"] if c["category"] is not None else "General",
                    expense_date=when.date(), expense_ts=when, active=True,
                    created_at=c["requested_at"], recorded_by=c["recorded_by"],
                    origin_change_id=c["change_id"])
            reasons[c["change_id"]] = None
        elif op == "delete":
            if eid in state and state[eid]["active"]:
                state[eid]["active"] = False
                reasons[c["change_id"]] = None
            else:
                reasons[c["change_id"]] = "not_found"
        else:
            reasons[c["change_id"]] = "unsupported_op"
    return state, reasons


def replay_voids(voids, tickets):
    """Status of every void: 'deleted' the first time a stored sale is voided."""
    present = {t["sale_id"] for t in tickets}
    status = {}
    for v in sorted(voids, key=lambda r: (r["requested_at"], r["void_id"])):
        if v["sale_id"] in present:
            present.discard(v["sale_id"])
            status[v["void_id"]] = "deleted"
        else:
            status[v["void_id"]] = "not_found"
    return status


def fold(name, collapse_inner=True):
    text = unicodedata.normalize("NFC", name).strip()
    if collapse_inner:
        text = re.sub(r"\s+", " ", text)
    return text.lower()
