"""Idempotent upserts of feed lines, kept in a store that merges its own files.

The current line of every store, product and day lives in a ``CompactStore``. A
correction replaces a line by its larger delivery position, so batches may be
applied in any split, and again after a failure, without changing the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.feed import FEED_KEY
from shelfcast.sources.compact_store import CompactStore
from shelfcast.sources.tables import FEED_SCHEMA

LINE_COLUMNS = ["store_id", "product_id", "date", "row_ord", "units_sold"]
LINES_SCHEMA = "store_id string, product_id string, date date, row_ord long, units_sold int"


def keyed_lines(lines: DataFrame) -> DataFrame:
    """Lines with non-null store, product and date."""
    return lines.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("date").isNotNull())


def line_store(spark: SparkSession, state_dir: str) -> CompactStore:
    """Current lines with what an upsert of daily sales needs."""
    return CompactStore(spark, state_dir, LINES_SCHEMA, FEED_KEY, ["row_ord"])


def committed_content(spark: SparkSession, state_dir: str) -> dict[str, str | None]:
    """Every input batch covered by a commit, with what it held when it was last applied."""
    return line_store(spark, state_dir).state().notes


def committed_batches(spark: SparkSession, state_dir: str) -> set[str]:
    """Names of every input batch covered by a committed upsert."""
    return set(committed_content(spark, state_dir))


def apply_batch(spark: SparkSession, batch_lines: DataFrame, state_dir: str, tag: str,
                covers: dict[str, str | None] | None = None) -> None:
    """Upsert one batch of feed lines. ``covers`` names the input batches in it and what each held."""
    store = line_store(spark, state_dir)
    store.commit(keyed_lines(batch_lines).select(*LINE_COLUMNS), store.state().notes | (covers or {tag: None}))


def merged_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Units and distinct stores per (product, date) over current lines."""
    return (line_store(spark, state_dir).read().groupBy("product_id", "date")
            .agg(F.coalesce(F.sum(F.col("units_sold").cast("long")), F.lit(0)).cast("long").alias("qty_sold"),
                 F.count("store_id").alias("n_stores")))


def feed_store(spark: SparkSession, state_dir: str) -> CompactStore:
    """Current lines with all their columns; its notes hold the change log by arrival day."""
    return CompactStore(spark, state_dir, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_SCHEMA), FEED_KEY, ["row_ord"])


def log_changes(store: CompactStore, lines: DataFrame, days: dict[dt.date, str]) -> None:
    """Commit the lines that arrived on ``days`` (day: what it holds) and log what each day changed.

    Per store, product and day of sale, the best line of each arrival day is
    compared with the best one before it, which the store or an earlier day
    has. Lines that turn up for a day already logged add to its entry.
    The comparison moves only keys, positions and units; whole lines go
    straight to the store.
    """
    keyed = keyed_lines(lines)
    first, last = keyed.agg(F.min("date"), F.max("date")).first()  # bounds that the scan of the store can use
    stored = store.committed().where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    compact = [*FEED_KEY, "row_ord", "units_sold"]
    both = keyed.select(*compact, F.to_date("received_at").alias("arrived")).unionByName(
        stored.select(*compact, F.lit(None).cast("date").alias("arrived")))
    # Dealt out once by the key, which serves the grouping and the window.
    per_day = both.repartition(*FEED_KEY).groupBy(*FEED_KEY, "arrived").agg(
        F.max_by("units_sold", "row_ord").alias("units_sold"), F.max("row_ord").alias("row_ord"))
    # A store reports a product and day once, and corrects it a few times at most.
    before = Window.partitionBy(*FEED_KEY).orderBy(F.asc_nulls_first("arrived")).rowsBetween(Window.unboundedPreceding, -1)
    compared = per_day.withColumn("old", F.max(F.struct("row_ord", "units_sold")).over(before)).where("arrived is not null")
    changed = compared.where(F.col("old").isNull() | (F.col("row_ord") > F.col("old.row_ord")))
    units = [F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("units_sold", "old.units_sold")]
    found = {r.arrived: r for r in changed.groupBy("arrived").agg(
        F.count_if(F.col("old").isNull()).alias("n_new"), F.count_if(F.col("old").isNotNull()).alias("n_replaced"),
        F.sum(units[0] - units[1]).alias("units_change"), F.min("date").alias("oldest_date")).collect()}  # one row per day
    notes = dict(store.state().notes)
    for day, content in days.items():
        entry = notes.get(day.isoformat(), {"n_new": 0, "n_replaced": 0, "units_change": 0, "oldest_date": None})
        if day in found:
            row, oldest = found[day], entry["oldest_date"]
            entry = {c: entry[c] + row[c] for c in ("n_new", "n_replaced", "units_change")} | {
                "oldest_date": min(filter(None, (oldest, row.oldest_date.isoformat())))}
        notes[day.isoformat()] = entry | {"content": content}
    store.commit(keyed.select(*[f.name for f in FEED_SCHEMA]), notes)


def change_log(store: CompactStore) -> DataFrame:
    """One row per arrival day: lines that were new, lines that replaced others, and what that did to the units sold."""
    rows = [(dt.date.fromisoformat(day), e["n_new"], e["n_replaced"], e["units_change"],
             e["oldest_date"] and dt.date.fromisoformat(e["oldest_date"])) for day, e in store.state().notes.items()]
    return store.spark.createDataFrame(rows, "commit_date date, n_new long, n_replaced long, units_change long, oldest_date date")
