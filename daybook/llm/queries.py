"""The operators applied to the stored tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.decontamination import find_passages
from daybook.llm.licenses import find_licenses
from daybook.llm.line_dedup import repeated_lines
from daybook.llm.mixing import mix_sources
from daybook.llm.personal_data import FORMATS, find_personal_data
from daybook.llm.quality import passes, rule_ledger
from daybook.llm.secret_scan import find_secrets
from daybook.llm.sharding import interleaved_shards
from daybook.llm.simhash import near_duplicates
from daybook.llm.substring_dedup import repeated_passages

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(spans: str, kinds: list[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(kinds))


def _span_report(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Per document how many spans there are of each of ``kinds``, their digest, and all spans."""
    counts = [F.size(_of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts,
                        F.sha2(_listed(_of_kinds(spans, kinds)), 256).alias("base_sha256"),
                        _listed(F.col(spans)).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of the sources takes."""
    docs = _table(spark, data_dir, "documents")
    return mix_sources(docs).select("doc_id", "source", "size", "source_size", "target", "taken", "copies")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of each document that an earlier document has as well."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return _span_report(find_secrets(_table(spark, data_dir, "documents")), "secrets",
                        ["assign", "access", "hex"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of lines of each document that an earlier document has as well."""
    return repeated_lines(_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document shares with the benchmark items."""
    found = find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        "contaminated", "passages")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return _span_report(find_personal_data(_table(spark, data_dir, "documents")), "personal",
                        list(FORMATS))


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document, every shard with the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    placed = interleaved_shards(docs, SHARDS, identity=("doc_id", "text_crc32"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the standard policy's verdict for each document."""
    ledger = rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~passes("basic")).alias("base_failed"),
                         passes("standard").alias("kept"), "failed")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names in each document, and the labels of its names and notices."""
    found = find_licenses(_table(spark, data_dir, "documents"))
    names = F.filter("licenses", lambda place: place["kind"] == "name")
    starts = F.transform(names, lambda place: place["start"].cast("long"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(
        places, lambda place: place["label"]))), ",")
    return found.select("doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(names).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda place: place["share"])), F.lit(0.0))
                        .alias("score"))
