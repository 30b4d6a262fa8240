"""daybook: point-of-sale analytics for a small café, built on Spark.

The library turns the shop's three core tables (products, tickets, expenses) and
its raw change requests into daily ledgers, product rankings, period comparisons,
forecasts, data-quality reports and published JSON documents, and keeps the
day-by-product summary current from streams of late-arriving rows.

Layout:
  sources/    declared table schemas, readers and writers
  functions/  column expressions shared by every job (time zone, money, labels)
  operators/  reusable building blocks (deduplicated sales, rollups, change sets)
  plans/      the reports and jobs, one function per named query
  streaming/  Structured Streaming jobs with checkpointed, idempotent sinks
"""

__all__ = ["session"]
