"""Published documents: valid JSON whose sections equal the reports they show."""

from __future__ import annotations

import datetime as dt
import json

from conftest import data_dir
from daybook.plans import comparison, documents, periods, products
from daybook.sources import Tables

AS_OF = dt.date(2024, 6, 20)


def _doc(df) -> dict:
    rows = df.collect()
    assert len(rows) == 1
    return json.loads(rows[0]["document"])


def test_dashboard_document(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    doc = _doc(documents.dashboard_document(t.tickets, t.expenses, t.products, AS_OF))
    kpis = periods.dashboard_kpis(t.tickets, t.expenses, AS_OF).first()
    assert doc["report"] == "dashboard" and doc["as_of"] == AS_OF.isoformat()
    assert doc["today"]["transactions"] == kpis["today_transactions"]
    assert doc["yesterday"]["revenue"] == float(kpis["yesterday_revenue"])
    top = products.top_products_month(t.tickets, t.products, AS_OF).orderBy("rank").collect()
    assert [p["product_id"] for p in doc["top_products_month"]] == [r["product_id"] for r in top]
    trend = periods.daily_trend(t.tickets, AS_OF).collect()
    assert [d["sale_date"] for d in doc["trend"]] == [r["sale_date"].isoformat() for r in trend]


def test_other_documents_have_their_sections(spark):
    t = Tables.load(spark, data_dir("sf0.01"))
    weekly = _doc(documents.weekly_report_document(t.tickets, t.products, AS_OF))
    assert len(weekly["days"]) == periods.weekly_by_day(t.tickets, AS_OF).count()
    assert weekly["summary"]["days_operated"] == len(weekly["days"])
    monthly = _doc(documents.monthly_report_document(t.tickets, t.products, 2024, 6))
    assert monthly["summary"]["month_name"] == "junio de 2024"
    assert len(monthly["days"]) == monthly["summary"]["days_operated"]
    forecast = _doc(documents.forecast_document(t.tickets, t.products, AS_OF))
    assert forecast["recommendation"]["kind"] in ("info", "warning", "success")
    assert set(forecast["projection"]) == {"week_revenue", "week_units", "week_transactions",
                                           "month_revenue", "month_units", "month_transactions"}
    trends = _doc(documents.trends_document(t.tickets, t.products, AS_OF))
    units = [p["units"] for p in trends["product_classes"]]
    assert units == sorted(units, reverse=True)
    assert trends["insights"]["star_product_id"] == trends["product_classes"][0]["product_id"]
    on_sale = products.active_products(t.products).count()
    assert sum(c["products"] for c in trends["class_sizes"]) == on_sale > len(trends["product_classes"]) == documents.LISTED
    cmp_doc = _doc(documents.comparison_document(t.tickets, AS_OF))
    variations = {v["metric"]: v for v in cmp_doc["variations"]}
    expected = {r["metric"]: r["pct_change"] for r in comparison.month_variation(t.tickets, AS_OF).collect()}
    assert {m: v["pct_change"] for m, v in variations.items()} == expected
    assert [r["seq"] for r in cmp_doc["recommendations"]] == [1, 2, 3]
