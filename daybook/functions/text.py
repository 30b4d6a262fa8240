"""Text folding for catalog names.

Spark SQL has no Unicode normalisation function, so that one step runs as an
Arrow-batched pandas UDF, applied to the catalog (a small dimension), never to the
fact table. Trimming and lower case are column expressions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.functions.money import col_, trim_ws


def _composed(name: Column) -> Column:
    """The name in Unicode normal form C."""
    @F.pandas_udf("string")
    def compose(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return compose(name)


def folded_name_loose(name: Column | str) -> Column:
    """NFC, trimmed and lower-cased, inner white space kept as stored."""
    return F.lower(trim_ws(_composed(col_(name))))


def folded_name(name: Column | str) -> Column:
    """Catalog name folded for clash detection: NFC, trimmed, inner white space
    collapsed, lower-cased (accents are kept)."""
    return F.regexp_replace(folded_name_loose(name), r"(?U)\s+", " ")
