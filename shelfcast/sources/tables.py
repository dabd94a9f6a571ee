"""Explicit schemas and readers for every table the jobs use.

Tables are Parquet files or folders named ``<table>.parquet`` under one base
folder. Reading with a declared schema keeps types stable whatever writer
produced the files, and lets Spark prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.session import path_exists

FEED_SCHEMA = T.StructType([
    T.StructField("row_ord", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("inventory_level", T.IntegerType()),
    T.StructField("units_sold", T.IntegerType()),
    T.StructField("demand_forecast", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("weather_condition", T.StringType()),
    T.StructField("holiday_promo", T.IntegerType()),
    T.StructField("competitor_pricing", T.DoubleType()),
    T.StructField("seasonality", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# Columns the loader keeps from a feed line (region and the feed's own
# forecast are not part of the inventory model).
FEED_COLUMNS = [
    "row_ord", "date", "store_id", "product_id", "category", "inventory_level",
    "units_sold", "price", "discount", "weather_condition", "holiday_promo",
    "competitor_pricing", "seasonality", "received_at",
]

SCHEMAS: dict[str, T.StructType] = {
    "store_daily": FEED_SCHEMA,
    "product_master": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price", T.DecimalType(10, 2)),
    ]),
    "daily_demand": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("qty_sold", T.LongType()),
    ]),
    "demand_context": T.StructType([
        T.StructField("sale_id", T.LongType()),
        T.StructField("weather_condition", T.StringType()),
        T.StructField("is_holiday_promo", T.BooleanType()),
        T.StructField("price_at_sale", T.DecimalType(10, 2)),
        T.StructField("discount_pct", T.DecimalType(5, 2)),
        T.StructField("competitor_pricing", T.DecimalType(10, 2)),
        T.StructField("seasonality", T.StringType()),
    ]),
    "stock_levels": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("current_stock", T.LongType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]),
    "supply_terms": T.StructType([
        T.StructField("supplier_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("lead_time_days", T.IntegerType()),
        T.StructField("min_order_qty", T.IntegerType()),
    ]),
    "supply_receipts": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("supplier_id", T.LongType()),
        T.StructField("ordered_on", T.DateType()),
        T.StructField("received_on", T.DateType()),
        T.StructField("qty_received", T.IntegerType()),
    ]),
    "category_policy": T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("lead_time_min", T.IntegerType()),
        T.StructField("lead_time_max", T.IntegerType()),
        T.StructField("min_order_options", T.ArrayType(T.IntegerType())),
    ]),
}


#: Names the folder that an overlay was laid over.
OVERLAY_MARKER = "overlay_of"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def overlay_tables(spark: SparkSession, base_dir: str, tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write newer versions of some tables into ``out_dir``, which then stands for ``base_dir`` with these replaced.

    Every job accepts ``out_dir`` as its folder of tables. Overlays may be laid over each other.
    """
    for name, table in tables.items():
        table.write.parquet(table_path(out_dir, name))
    spark.createDataFrame([(base_dir,)], "value string").coalesce(1).write.text(os.path.join(out_dir, OVERLAY_MARKER))
    return out_dir


def find_table(spark: SparkSession, base_dir: str, name: str) -> str:
    """Path of a table in ``base_dir``, or in the folder that it was laid over if it has no such table itself."""
    while not path_exists(spark, table_path(base_dir, name)) and path_exists(spark, os.path.join(base_dir, OVERLAY_MARKER)):
        base_dir = spark.read.text(os.path.join(base_dir, OVERLAY_MARKER)).first()[0]
    return table_path(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", all_columns: bool = False,
               **options: str) -> DataFrame:
    """Read stored table ``name`` with its declared schema.

    Parquet files ``<base_dir>/<name>.parquet`` by default, with ``all_columns``
    also those that the declared schema lacks. Any other file
    source (``orc``, ``json``, ``csv``, ...) reads ``<base_dir>/<name>.<fmt>``
    with ``options``; ``jdbc`` reads table ``name`` from the database at
    ``options['url']`` and ignores ``base_dir``.
    """
    if fmt == "parquet" and not options:
        reader = spark.read if all_columns else spark.read.schema(SCHEMAS[name])
        return reader.parquet(find_table(spark, base_dir, name))
    if fmt == "jdbc":
        loaded = spark.read.format("jdbc").options(dbtable=name, **options).load()
        return loaded.select(*[loaded[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])
    path = os.path.join(base_dir, f"{name}.{fmt}")
    return spark.read.format(fmt).schema(SCHEMAS[name]).options(**options).load(path)


def read_feed(spark: SparkSession, path: str, all_columns: bool = False) -> DataFrame:
    """Read the raw feed with a fixed schema, selecting columns by name.

    Every delivered line is kept, exact repeats included, with its delivery
    position ``row_ord``. A missing path raises instead of giving zero rows.
    """
    df = spark.read.schema(FEED_SCHEMA).parquet(path)
    return df if all_columns else df.select(*FEED_COLUMNS)


class Tables:
    """Lazy access to the tables of one base folder: ``Tables(spark, d).daily_demand``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def feed(self, all_columns: bool = True) -> DataFrame:
        return read_feed(self.spark, find_table(self.spark, self.base_dir, "store_daily"), all_columns)
