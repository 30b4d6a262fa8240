"""Change sets: catalog changes, expense changes and sale voids.

Requests are applied in (requested_at, id) order, each on the state left by the
earlier ones, and produce a new snapshot plus one outcome row per request.

* Expenses and sale voids: a row's state changes only at its first successful
  delete, so every outcome follows from per-key aggregates (the first delete,
  the first void) joined back to the requests.
* Catalog: creates and updates must also keep names unique at the moment they
  apply, and renames and hard deletes free names for later requests. Which names
  are free is settled in ``operators/unique_names.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions import labels as L
from daybook.functions.time import local_wall_time
from daybook.operators.changesets import (
    APPLIED, REJECTED, first_failure, is_before, order_key, parsed_fields,
)
from daybook.operators.unique_names import names_free

def _status(reason_col: str = "reason"):
    return F.when(F.col(reason_col).isNull(), F.lit(APPLIED)).otherwise(F.lit(REJECTED))


def _max_id(df: DataFrame, column: str) -> int:
    return df.agg(F.max(column)).collect()[0][0] or 0


# ------------------------------------------------------------------ expenses

def expense_change_decisions(expenses: DataFrame, changes: DataFrame) -> DataFrame:
    """Every expense change with its parsed fields, ``key`` and rejection ``reason``."""
    ch = parsed_fields(changes, "concept", "amount").withColumn("key", order_key())
    snap = expenses.select("expense_id", F.lit(True).alias("exists"),
                           F.coalesce(F.col("active"), F.lit(False)).alias("was_active"))
    deletes = (ch.filter((F.col("op") == "delete") & F.col("expense_id").isNotNull())
               .groupBy("expense_id").agg(F.min("key").alias("first_delete")))
    rows = ch.join(snap, "expense_id", "left").join(deletes, "expense_id", "left")
    op = F.col("op")
    is_cu = op.isin("create", "update")
    exists = F.coalesce(F.col("exists"), F.lit(False))
    active_now = exists & F.col("was_active") & is_before(F.col("key"), F.col("first_delete"))
    missing = (F.col("concept_t").isNull() | (F.col("concept_t") == "") |
               F.col("amount_num").isNull() | (F.col("amount_num") == 0))
    out_of_range = (F.col("amount_num") < 0) | (F.col("amount_num") > L.MAX_EXPENSE_AMOUNT)
    reason = first_failure([
        ("unsupported_op", ~op.isin("create", "update", "delete")),
        ("missing_fields", is_cu & missing),
        ("amount_range", is_cu & out_of_range),
        ("not_found", (op == "update") & ~F.coalesce(active_now, F.lit(False))),
        ("not_found", (op == "delete") & ~F.coalesce(
            exists & F.col("was_active") & (F.col("key") == F.col("first_delete")), F.lit(False))),
    ])
    return rows.withColumn("reason", reason)


def expense_change_outcomes(expenses: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per expense change: applied or rejected, and why."""
    dec = expense_change_decisions(expenses, changes)
    return dec.select("change_id", "op", "expense_id", _status().alias("status"), "reason")


def apply_expense_changes(expenses: DataFrame, changes: DataFrame) -> DataFrame:
    """The expense table after every change (existing rows plus created ones)."""
    dec = expense_change_decisions(expenses, changes).checkpoint()
    ok = F.col("reason").isNull()
    description = F.coalesce(F.regexp_replace("description", r"(?U)^\s+|\s+$", ""), F.lit(""))
    upd = (dec.filter(ok & (F.col("op") == "update")).groupBy("expense_id").agg(
        F.max_by(F.struct(F.col("concept_t").alias("concept"),
                          F.col("amount_r").cast("decimal(10,2)").alias("amount"),
                          description.alias("description")), "key").alias("u")))
    dels = (dec.filter(ok & (F.col("op") == "delete")).select("expense_id")
            .withColumn("deleted", F.lit(True)))
    base = expenses.join(upd, "expense_id", "left").join(dels, "expense_id", "left")
    kept = base.select(
        "expense_id",
        F.coalesce(F.col("u.concept"), F.col("concept")).alias("concept"),
        F.coalesce(F.col("u.amount"), F.col("amount")).cast("decimal(10,2)").alias("amount"),
        F.when(F.col("u").isNotNull(), F.col("u.description")).otherwise(F.col("description"))
        .alias("description"),
        "category", "expense_date", "expense_ts",
        F.when(F.col("deleted"), F.lit(False)).otherwise(F.col("active")).alias("active"),
        "created_at", "recorded_by", F.lit(None).cast("bigint").alias("origin_change_id"))
    base_id = _max_id(expenses, "expense_id")
    local = local_wall_time("requested_at")
    created = dec.filter(ok & (F.col("op") == "create")).select(
        (F.lit(base_id) + F.col("change_id")).cast("bigint").alias("expense_id"),
        F.col("concept_t").alias("concept"),
        F.col("amount_r").cast("decimal(10,2)").alias("amount"),
        description.alias("description"),
        F.coalesce(F.col("category"), F.lit(L.DEFAULT_CATEGORY)).alias("category"),
        F.to_date(local).alias("expense_date"), local.alias("expense_ts"),
        F.lit(True).alias("active"), F.col("requested_at").alias("created_at"), "recorded_by",
        F.col("change_id").alias("origin_change_id"))
    return kept.unionByName(created)


# --------------------------------------------------------------- sale voids

def sale_void_outcomes(voids: DataFrame, tickets: DataFrame, products: DataFrame) -> DataFrame:
    """One row per void: 'deleted' for the first void of a stored sale, else 'not_found'."""
    v = voids.withColumn("key", order_key("requested_at", "void_id"))
    first = v.groupBy("sale_id").agg(F.min("key").alias("first_void"))
    voided = (tickets.select("sale_id", "product_id", "total", "sale_date")
              .join(first.select("sale_id"), "sale_id", "left_semi").distinct())
    rows = v.join(first, "sale_id", "left").join(voided, "sale_id", "left")
    names = products.select("product_id", F.col("name").alias("product_name"))
    rows = rows.join(names, "product_id", "left")
    deleted = (F.col("key") == F.col("first_void")) & F.col("sale_date").isNotNull()
    return rows.select(
        "void_id", "sale_id",
        F.when(deleted, F.lit("deleted")).otherwise(F.lit("not_found")).alias("status"),
        F.when(deleted, F.col("product_id")).alias("product_id"),
        F.when(deleted, F.col("product_name")).alias("product_name"),
        F.when(deleted, F.col("total")).alias("total"),
        F.when(deleted, F.col("sale_date")).alias("sale_date"))


def remaining_tickets(tickets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Tickets without the sales deleted by the voids (copies of other sales kept)."""
    gone = outcomes.filter(F.col("status") == "deleted").select("sale_id")
    return tickets.join(gone, "sale_id", "left_anti")


# ------------------------------------------------------------------ catalog

def product_change_decisions(products: DataFrame, changes: DataFrame, tickets: DataFrame,
                             last_given_id: int | None = None) -> DataFrame:
    """Every catalog change with its parsed fields, ``holder``, ``key``, ``delete_kind``
    and final rejection ``reason``.

    A created product gets the id ``last_given_id`` + change_id, by default above
    the largest id in ``products``. Requests were written before these ids were
    given, so a request that names one finds no product. Pass ``last_given_id``
    when ``products`` already holds products created by earlier requests.
    """
    max_id = _max_id(products, "product_id") if last_given_id is None else last_given_id
    ch = parsed_fields(changes, "name", "price").withColumn("key", order_key())
    snap = products.filter(F.col("product_id") <= max_id).select(
        "product_id", F.lit(True).alias("exists"),
        F.coalesce(F.col("active"), F.lit(False)).alias("was_active"))
    sold = tickets.select("product_id").distinct().withColumn("has_tickets", F.lit(True))
    deletes = (ch.filter((F.col("op") == "delete") & F.col("product_id").isNotNull())
               .groupBy("product_id").agg(F.min("key").alias("first_delete")))
    rows = (ch.join(snap, "product_id", "left").join(sold, "product_id", "left")
            .join(deletes, "product_id", "left"))
    op = F.col("op")
    is_cu = op.isin("create", "update")
    exists = F.coalesce(F.col("exists"), F.lit(False))
    active0 = F.coalesce(F.col("was_active"), F.lit(False))
    has_tickets = F.coalesce(F.col("has_tickets"), F.lit(False))
    first_delete_applies = exists & (~has_tickets | active0)
    active_now = exists & active0 & is_before(F.col("key"), F.col("first_delete"))
    missing = (F.col("name_t").isNull() | (F.col("name_t") == "") |
               F.col("price_num").isNull() | (F.col("price_num") == 0))
    reason = first_failure([
        ("unsupported_op", ~op.isin("create", "update", "delete")),
        ("missing_fields", is_cu & missing),
        ("price_below_min", is_cu & (F.col("price_num") < L.MIN_PRODUCT_PRICE)),
        ("price_above_max", is_cu & (F.col("price_r") > L.MAX_PRODUCT_PRICE)),
        ("not_found", (op == "update") & ~F.coalesce(active_now, F.lit(False))),
        ("not_found", (op == "delete") & ~F.coalesce(
            first_delete_applies & (F.col("key") == F.col("first_delete")), F.lit(False))),
    ])
    base = rows.select(
        "change_id", "op", "product_id", "name_t", "price_r", "category", "requested_at", "key",
        F.when(op == "create", F.lit(max_id) + F.col("change_id")).otherwise(F.col("product_id"))
        .alias("holder"),
        F.when(op == "delete", F.when(has_tickets, F.lit("soft")).otherwise(F.lit("hard")))
        .alias("delete_kind"),
        reason.alias("pre_reason")).checkpoint()

    passed = F.col("pre_reason").isNull()
    verdict = names_free(
        products.select(F.col("product_id").alias("holder"), "name"),
        base.filter(passed & F.col("op").isin("create", "update"))
        .select("change_id", "holder", "key", F.col("name_t").alias("name")),
        base.filter(passed & (F.col("op") == "delete") & (F.col("delete_kind") == "hard")).select("holder", "key"))
    return (base.join(verdict, "change_id", "left")
            .withColumn("reason", F.coalesce(
                F.col("pre_reason"),
                F.when(F.col("op").isin("create", "update") & ~F.col("name_free"),
                       F.lit("duplicate_name"))))
            .drop("pre_reason", "name_free"))


def product_change_outcomes(products: DataFrame, changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per catalog change: applied or rejected, and why."""
    return outcome_rows(product_change_decisions(products, changes, tickets))


def outcome_rows(decisions: DataFrame) -> DataFrame:
    """The reported columns of decided catalog changes."""
    return decisions.select("change_id", "op", "product_id", _status().alias("status"), "reason")


def apply_product_changes(products: DataFrame, changes: DataFrame, tickets: DataFrame,
                          decisions: DataFrame | None = None) -> DataFrame:
    """The catalog after every change: updated, soft-deleted, removed and created products."""
    dec = decisions if decisions is not None else product_change_decisions(products, changes, tickets)
    ok = F.col("reason").isNull()
    upd = (dec.filter(ok & (F.col("op") == "update")).groupBy("product_id").agg(
        F.max_by(F.struct(F.col("name_t").alias("name"),
                          F.col("price_r").cast("decimal(10,2)").alias("price"),
                          local_wall_time("requested_at").alias("updated_at")), "key").alias("u")))
    soft = (dec.filter(ok & (F.col("op") == "delete") & (F.col("delete_kind") == "soft"))
            .select("product_id", local_wall_time("requested_at").alias("deleted_at"))
            .withColumn("soft_deleted", F.lit(True)))
    hard = dec.filter(ok & (F.col("op") == "delete") & (F.col("delete_kind") == "hard")) \
        .select("product_id")
    kept = (products.join(hard, "product_id", "left_anti").join(upd, "product_id", "left")
            .join(soft, "product_id", "left"))
    kept = kept.select(
        "product_id",
        F.coalesce(F.col("u.name"), F.col("name")).alias("name"),
        F.coalesce(F.col("u.price"), F.col("price")).cast("decimal(10,2)").alias("price"),
        "category",
        F.when(F.col("soft_deleted"), F.lit(False)).otherwise(F.col("active")).alias("active"),
        "created_at",
        F.coalesce(F.col("deleted_at"), F.col("u.updated_at"), F.col("updated_at"))
        .alias("updated_at"))
    local = local_wall_time("requested_at")
    created = dec.filter(ok & (F.col("op") == "create")).select(
        F.col("holder").cast("bigint").alias("product_id"), F.col("name_t").alias("name"),
        F.col("price_r").cast("decimal(10,2)").alias("price"),
        F.coalesce(F.col("category"), F.lit(L.DEFAULT_CATEGORY)).alias("category"),
        F.lit(True).alias("active"), local.alias("created_at"), local.alias("updated_at"))
    return kept.unionByName(created)


def catalog_history(products: DataFrame, changes: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every version of each product with the local time span in which it was valid.

    A version holds from ``valid_from`` (null for products as given) until before
    ``valid_to`` (null while it still holds). Updates and soft deletes begin a new
    version, removals only end one.
    """
    dec = product_change_decisions(products, changes, tickets).filter(F.col("reason").isNull())
    create, update = F.col("op") == "create", F.col("op") == "update"
    removed = F.coalesce((F.col("op") == "delete") & (F.col("delete_kind") == "hard"), F.lit(False))
    events = dec.select(
        F.col("holder").cast("bigint").alias("product_id"), "key",
        F.when(create, F.col("change_id")).alias("origin_change_id"),
        F.when(create | update, F.col("name_t")).alias("name"),
        F.when(create | update, F.col("price_r").cast("decimal(10,2)")).alias("price"),
        F.when(create, F.coalesce(F.col("category"), F.lit(L.DEFAULT_CATEGORY))).alias("category"),
        (create | update).alias("active"), removed.alias("removed"))
    given = products.select("product_id", "name", "price", "category", "active", F.lit(False).alias("removed"))
    order = Window.partitionBy("product_id").orderBy(F.col("key").asc_nulls_first())
    latest = lambda column: F.last(column, ignorenulls=True).over(order).alias(column)
    first = lambda column: F.first(column).over(order).alias(column)
    versions = given.unionByName(events, allowMissingColumns=True).select(
        "product_id", first("origin_change_id"), F.row_number().over(order).alias("version"),
        latest("name"), latest("price"), first("category"), "active",
        local_wall_time("key.t").alias("valid_from"),
        F.lead(local_wall_time("key.t")).over(order).alias("valid_to"), "removed")
    return versions.filter(~F.col("removed")).drop("removed")
