"""Feature-engineering jobs over the stored sales tables, and their exports."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import features as ops
from shelfcast.session import new_work_dir
from shelfcast.sources import Tables

log = logging.getLogger(__name__)


def _base(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.feature_base(t.daily_demand, t.demand_context, t.product_master)


def feature_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sales joined to their context and product category."""
    return _base(spark, base_dir)


def encoder_mapping(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Sorted 0-based codes of weather and category labels ('unknown' for null)."""
    return ops.encoder_mapping(ops.for_product(_base(spark, base_dir), product_id))


def label_encode(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """Feature base rows with weather and category codes fitted on the same rows."""
    encoded = ops.label_encode(ops.for_product(_base(spark, base_dir), product_id))
    return encoded.select("sale_id", "product_id", "date", "qty_sold", "weather_encoded", "category_encoded")


def label_encode_saved(spark: SparkSession, base_dir: str,
                       mapping: dict[str, dict[str, int]] | None = None) -> DataFrame:
    """Weather and category codes from a saved mapping; unseen labels get null."""
    table = ops.mapping_frame(spark, mapping or ops.DEFAULT_MAPPING)
    return ops.apply_mapping(_base(spark, base_dir), table).select("sale_id", "weather_encoded", "category_encoded")


def lag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units sold 7 and 28 rows earlier in each product's series."""
    return ops.with_lags(_base(spark, base_dir)).select(
        "sale_id", "product_id", "date", "qty_sold", "lag_1_week", "lag_4_week")


def rolling_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and sample std of the 28 previous rows (needing 7), current row excluded."""
    return ops.with_rolling(_base(spark, base_dir)).select(
        "sale_id", "product_id", "date", "rolling_avg_4w", "rolling_std_4w")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar month and ISO week of every sales row."""
    demand = Tables(spark, base_dir).daily_demand
    return ops.with_calendar(demand).select("sale_id", "date", "month", "week_of_year")


def feature_matrix(spark: SparkSession, base_dir: str, product_id: str | None = None) -> DataFrame:
    """The 13-column demand feature matrix with incomplete rows dropped."""
    return ops.feature_matrix(_base(spark, base_dir), product_id)


def chronological_split(spark: SparkSession, base_dir: str, train_share: float = 0.8) -> DataFrame:
    """The feature matrix with the earliest train_share of dates marked 'train'."""
    return ops.chronological_split(ops.feature_matrix(_base(spark, base_dir)), train_share)


def write_encoders(mapping: DataFrame, path: str) -> None:
    """Write the label codes as JSON lines: column_name, classes, mapping."""
    ops.encoder_table(mapping).coalesce(1).write.mode("overwrite").json(path)


def encoder_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit codes over all products, write them as JSON and return them read back."""
    out_dir = out_dir or new_work_dir(spark, "encoders")
    write_encoders(ops.encoder_mapping(_base(spark, base_dir)), out_dir)
    return spark.read.schema("column_name string, classes array<string>, mapping map<string,int>").json(out_dir)


def feature_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the all-product feature matrix as Parquet and its label codes as JSON beside it.

    The codes are fitted once, written, and the matrix is encoded with the
    written copy, so the exported matrix and codes always agree. Returns the
    matrix rows read back from the files.
    """
    out_dir = out_dir or new_work_dir(spark, "features")
    base = _base(spark, base_dir)
    codes_dir = os.path.join(out_dir, "label_codes")
    ops.encoder_mapping(base).write.mode("overwrite").parquet(codes_dir)
    codes = spark.read.parquet(codes_dir)
    write_encoders(codes, os.path.join(out_dir, "encoders.json"))
    matrix_dir = os.path.join(out_dir, "feature_matrix")
    ops.feature_matrix(base, mapping=codes).write.mode("overwrite").parquet(matrix_dir)
    written = spark.read.parquet(matrix_dir)
    summary = export_summary(spark, out_dir).first()
    log.info("feature matrix written to %s: %d rows, %d columns", matrix_dir, summary.n_rows, summary.n_columns)
    return written.select(*ops.MATRIX_COLUMNS)


def export_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row and column count of an exported feature matrix."""
    written = spark.read.parquet(os.path.join(out_dir, "feature_matrix"))
    return written.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(written.columns)))
