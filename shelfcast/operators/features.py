"""Leak-free demand-forecasting features over the stored sales tables.

Lags and rolling statistics count rows, not days, inside each product's
series ordered by date then sale id. A product's series holds at most one or
two rows per calendar day, so every window partition is bounded by the
length of the calendar, not by the size of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import broadcast_if_small
from shelfcast.operators.keys import group_offsets

ENCODED_COLUMNS = ["weather_condition", "category"]
UNKNOWN_LABEL = "unknown"
# Rows back for the one- and four-week lags.
LAG_SHORT = 7
LAG_LONG = 28
# Rolling frame: the 28 rows before the current one, needing at least 7.
ROLLING_ROWS = 28
ROLLING_MIN_ROWS = 7
# Label tables are joined by broadcast while they stay below this size.
LABELS_BROADCAST_MAX_ROWS = 100_000

# Default saved label codes: the usual weather and category labels, each coded in sorted order.
DEFAULT_MAPPING = {
    "weather_condition": {"Cloudy": 0, "Rainy": 1, "Snowy": 2, "Sunny": 3},
    "category": {"Clothing": 0, "Electronics": 1, "Furniture": 2, "Groceries": 3, "Toys": 4},
}

MATRIX_COLUMNS = ["product_id", "date", "month", "week_of_year", "is_holiday_promo", "weather_encoded",
                  "price", "lag_1_week", "lag_4_week", "rolling_avg_4w", "rolling_std_4w",
                  "category_encoded", "target"]


def feature_base(demand: DataFrame, context: DataFrame, products: DataFrame) -> DataFrame:
    """Daily sales joined to their context and product category (both inner)."""
    return (demand.join(context.select("sale_id", "weather_condition", "is_holiday_promo", "price_at_sale"),
                        "sale_id")
            .join(products.select("product_id", "category"), "product_id")
            .select("sale_id", "product_id", "date", "qty_sold", "weather_condition", "is_holiday_promo",
                    F.col("price_at_sale").cast("double").alias("price_at_sale"), "category"))


def for_product(base: DataFrame, product_id: str | None) -> DataFrame:
    """Restrict to one product; null or empty means all products."""
    return base if not product_id else base.where(F.col("product_id") == F.lit(product_id))


def encoder_mapping(base: DataFrame) -> DataFrame:
    """Sorted 0-based codes of weather and category labels; null reads as 'unknown'.

    Labels sort by code point. Codes come from a distributed rank (range
    partitioning plus per-range offsets), so a large label set never sits in
    one task.
    """
    labels = None
    for c in ENCODED_COLUMNS:
        part = base.select(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(UNKNOWN_LABEL)).alias("label"))
        labels = part if labels is None else labels.unionByName(part)
    distinct = labels.distinct().withColumn("n", F.lit(1))
    ranked = group_offsets(distinct, ["column_name", "label"])
    first = ranked.groupBy("column_name").agg(F.min("offset").alias("_first"))
    return (ranked.join(F.broadcast(first), "column_name")
            .select("column_name", "label", (F.col("offset") - F.col("_first")).cast("int").alias("code")))


def mapping_frame(spark, mapping: dict[str, dict[str, int]]) -> DataFrame:
    """A saved mapping ``{column: {label: code}}`` as ``(column_name, label, code)`` rows."""
    rows = [(c, label, int(code)) for c, labels in mapping.items() for label, code in labels.items()]
    return spark.createDataFrame(rows, "column_name string, label string, code int")


def apply_mapping(base: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``weather_encoded`` and ``category_encoded`` from a label table.

    A null value reads as 'unknown'; labels absent from the table get null.
    """
    mapping = broadcast_if_small(mapping, LABELS_BROADCAST_MAX_ROWS)
    out = base
    for c, target in [("weather_condition", "weather_encoded"), ("category", "category_encoded")]:
        codes = mapping.where(F.col("column_name") == c).select(
            F.col("label").alias(f"_{c}_label"), F.col("code").alias(target))
        out = out.join(codes, F.coalesce(F.col(c), F.lit(UNKNOWN_LABEL)) == F.col(f"_{c}_label"), "left").drop(
            f"_{c}_label")
    return out


def label_encode(base: DataFrame) -> DataFrame:
    """Codes fitted on the same rows and applied to them: every row gets a code.

    The fitted table (one row per label) is checkpointed once, so both code
    joins read it instead of re-running the fit.
    """
    return apply_mapping(base, encoder_mapping(base).checkpoint())


def _series() -> Window:
    return Window.partitionBy("product_id").orderBy("date", "sale_id")


def with_lags(base: DataFrame) -> DataFrame:
    """``lag_1_week`` and ``lag_4_week``: qty_sold 7 and 28 rows earlier, as doubles."""
    w = _series()
    return (base.withColumn("lag_1_week", F.lag("qty_sold", LAG_SHORT).over(w).cast("double"))
            .withColumn("lag_4_week", F.lag("qty_sold", LAG_LONG).over(w).cast("double")))


def with_rolling(base: DataFrame) -> DataFrame:
    """Mean and sample std of the 28 previous rows (current row excluded), needing 7."""
    frame = _series().rowsBetween(-ROLLING_ROWS, -1)
    enough = F.count("qty_sold").over(frame) >= ROLLING_MIN_ROWS
    return (base.withColumn("rolling_avg_4w", F.when(enough, F.avg(F.col("qty_sold").cast("double")).over(frame)))
            .withColumn("rolling_std_4w", F.when(enough, F.stddev_samp(F.col("qty_sold").cast("double")).over(frame))))


def with_calendar(df: DataFrame) -> DataFrame:
    """Calendar month and ISO 8601 week number (1-53, weeks start Monday)."""
    return df.withColumn("month", F.month("date")).withColumn("week_of_year", F.weekofyear("date"))


def feature_matrix(base: DataFrame, product_id: str | None = None,
                   mapping: DataFrame | None = None, keep_sale_id: bool = False) -> DataFrame:
    """The 13-column matrix; windows run before incomplete rows are dropped.

    Codes are fitted on the selected rows unless a saved ``mapping`` is given.
    Lags and rolling statistics share one shuffle and one sort per product.
    ``keep_sale_id`` adds the row's sale id, which orders rows of one day.
    """
    rows = for_product(base, product_id)
    encoded = apply_mapping(rows, mapping) if mapping is not None else label_encode(rows)
    full = with_calendar(with_rolling(with_lags(encoded)))
    out = full.select(
        "product_id", "date", "month", "week_of_year", "is_holiday_promo", "weather_encoded",
        F.col("price_at_sale").alias("price"), "lag_1_week", "lag_4_week", "rolling_avg_4w", "rolling_std_4w",
        "category_encoded", F.col("qty_sold").alias("target"), "sale_id")
    out = out.dropna(subset=MATRIX_COLUMNS)
    return out if keep_sale_id else out.drop("sale_id")


def chronological_split(matrix: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Label rows 'train' for the earliest ``floor(train_share * |dates|)`` distinct dates.

    The distinct dates form a table bounded by the calendar (one row per day),
    so ranking them in one window is cheap; the cut-off date then goes back
    to the matrix as a scalar subquery.
    """
    dates = matrix.select("date").distinct()
    ranked = dates.withColumn("_rank", F.row_number().over(Window.orderBy("date")))
    n_dates = dates.select(F.count(F.lit(1))).scalar()
    cutoff = ranked.where(F.col("_rank") <= F.floor(n_dates * F.lit(float(train_share)))).select(
        F.max("date")).scalar()
    split = F.when(F.col("date") <= cutoff, F.lit("train")).otherwise(F.lit("test"))
    return matrix.withColumn("split", split)


def encoder_table(mapping: DataFrame) -> DataFrame:
    """One row per encoded column: ordered class list and class -> code map."""
    return (mapping.groupBy("column_name")
            .agg(F.array_sort(F.collect_list(F.struct("code", "label"))).alias("_pairs"))
            .select("column_name",
                    F.transform("_pairs", lambda p: p["label"]).alias("classes"),
                    F.map_from_entries(F.transform("_pairs", lambda p: F.struct(p["label"], p["code"]))).alias(
                        "mapping")))


def next_day_features(daily: DataFrame) -> DataFrame:
    """Lags and rolling statistics of each product's next day, from one row per product and day (``qty_sold``).

    They equal what ``with_lags`` and ``with_rolling`` give a row added after the last one.
    """
    latest_first = Window.partitionBy("product_id").orderBy(F.desc("date"))
    rows = daily.withColumn("back", F.row_number().over(latest_first))
    recent = F.when(F.col("back") <= ROLLING_ROWS, F.col("qty_sold").cast("double"))
    enough = F.count(F.lit(1)) >= ROLLING_MIN_ROWS
    return rows.groupBy("product_id").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("n_days"),
        F.max(F.when(F.col("back") == LAG_SHORT, F.col("qty_sold"))).cast("double").alias("lag_1_week"),
        F.max(F.when(F.col("back") == LAG_LONG, F.col("qty_sold"))).cast("double").alias("lag_4_week"),
        F.when(enough, F.avg(recent)).alias("rolling_avg_4w"), F.when(enough, F.stddev_samp(recent)).alias("rolling_std_4w"))
