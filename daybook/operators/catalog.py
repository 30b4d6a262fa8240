"""Joining sales figures to the product catalog.

The catalog is a dimension of a few hundred rows that does not grow with the
sales. No join forces a broadcast: Spark sends the catalog to every task when its
size in bytes is below ``spark.sql.autoBroadcastJoinThreshold`` and joins by
shuffle otherwise. Facts are always aggregated by product_id *before* the join, so
the join sees at most one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def active(products: DataFrame) -> DataFrame:
    """Products on sale: active = true (false or null are left out)."""
    return products.filter(F.col("active") == F.lit(True))


def catalog_preserving_join(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Every catalog row with its per-product figures (null when unsold).

    An outer join can only broadcast its non-preserved side, so this is
    ``catalog LEFT JOIN figures``: the figures are already reduced to one row
    per product, and adaptive execution broadcasts them once their measured
    size is small, falling back to a sort-merge join otherwise.
    """
    return products.join(per_product, "product_id", "left")


def catalog_inner_join(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Figures of products present in the catalog only."""
    return per_product.join(products, "product_id", "inner")
