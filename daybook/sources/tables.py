"""Readers for the shop's tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of files, possibly
partitioned). ``Tables`` opens them lazily with their declared schemas, so a job
only scans what it uses and Catalyst prunes columns and pushes filters into the
parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the declared schema of table ``name``.

    For sources that do not carry the schema themselves (CSV, JSON, a
    database table): columns are matched by name, missing ones become null,
    and text is cast with ``try_cast`` so a malformed value becomes null
    instead of failing the job (the data-quality reports then count it).
    """
    have = set(df.columns)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name in have:
            source = df[field.name]
            cols.append((source.try_cast(field.dataType) if dict(df.dtypes)[field.name] == "string"
                         else source.cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_csv_table(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Read an exported CSV file (with a header row) of table ``name``.

    Text is kept as stored: leading and trailing spaces are part of a value
    (category and name variants differ only by them), a quoted value may hold line
    breaks and doubled quotes, and a quoted empty value is empty text where an
    unquoted one is null. A file with line breaks in values cannot be split, so
    export large tables as several files.
    """
    settings = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"',
                "nullValue": "\\N", **options}
    return conform(spark.read.options(**settings).csv(path), name)


def read_jdbc_table(spark: SparkSession, url: str, dbtable: str, name: str,
                    properties: dict | None = None, partition_column: str | None = None,
                    lower_bound: int | None = None, upper_bound: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` from a database over JDBC, conformed to its schema.

    Give ``partition_column`` (a numeric key such as sale_id) with its bounds
    and ``num_partitions`` so the read is split into parallel range queries
    instead of one connection pulling the whole table.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", dbtable)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    return conform(reader.load(), name)


@dataclass
class Tables:
    """Lazily opened tables of one data folder.

    ``format`` is 'parquet' (``<name>.parquet``, the default) or 'csv'
    (``<name>.csv`` exports with a header row, conformed to the declared
    schemas).
    """

    spark: SparkSession
    base: str
    format: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, base: str, format: str = "parquet") -> "Tables":
        if format not in ("parquet", "csv"):
            raise ValueError(f"format must be 'parquet' or 'csv', got {format!r}")
        return cls(spark, base, format)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.format == "csv":
                self._cache[name] = read_csv_table(self.spark, f"{self.base.rstrip('/')}/{name}.csv", name)
            else:
                self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def products(self) -> DataFrame:
        return self._get("products")

    @property
    def tickets(self) -> DataFrame:
        return self._get("tickets")

    @property
    def expenses(self) -> DataFrame:
        return self._get("expenses")

    @property
    def sale_requests(self) -> DataFrame:
        return self._get("sale_requests")

    @property
    def product_changes(self) -> DataFrame:
        return self._get("product_changes")

    @property
    def expense_changes(self) -> DataFrame:
        return self._get("expense_changes")

    @property
    def sale_voids(self) -> DataFrame:
        return self._get("sale_voids")
