"""Helpers shared by the operators: written intermediate tables and safe column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.session import new_work_dir

#: Input columns go by this and their number while an operator works, so that they cannot clash
#: with its own.
ROW = "_row_"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and return it read back.

    Cuts the lineage: what is computed from the table survives lost executors
    without recomputing what came before, and a join of two staged tables reads
    both through plain exchanges, so that adaptive execution can split hot keys.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The columns of ``df`` by number, beside the given columns."""
    return df.select(*[df[f"`{c}`"].alias(f"{ROW}{i}") for i, c in enumerate(df.columns)],
                     *[column.alias(name) for name, column in columns.items()])


def restored(df: DataFrame, columns: list[str]) -> DataFrame:
    """The packed ``columns`` by name again and nothing else."""
    return unpacked(df, columns)


def unpacked(df: DataFrame, columns: list[str], **outputs: Column) -> DataFrame:
    """The packed ``columns`` by name again, followed by ``outputs``.

    An input column with the name of an output gives way to the output.
    """
    taken = {name.lower() for name in outputs}
    return df.select(*[F.col(f"{ROW}{i}").alias(c) for i, c in enumerate(columns)
                       if c.lower() not in taken],
                     *[column.alias(name) for name, column in outputs.items()])
