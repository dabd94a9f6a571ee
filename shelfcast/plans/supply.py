"""Supplier jobs: measured lead times that other jobs can use, and a replay of the reorder policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import supply as ops
from shelfcast.operators.planning import DEFAULT_Z
from shelfcast.session import new_work_dir
from shelfcast.sources import Tables, overlay_tables, read_table


def measured_supply_terms(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Supplier terms with lead times measured from deliveries, written so that other jobs can use them.

    Pass ``out_dir`` as ``base_dir`` to any job, and it reads these terms and all
    other tables as they are. The stored terms stay unchanged.
    """
    t = Tables(spark, base_dir)
    measured = ops.measured_supply_terms(t.supply_terms, t.supply_receipts)
    folder = overlay_tables(spark, base_dir, {"supply_terms": measured}, out_dir or new_work_dir(spark, "measured-terms"))
    return read_table(spark, folder, "supply_terms", all_columns=True)


def replenishment_backtest(spark: SparkSession, base_dir: str, n_months: int = 6, z: float = DEFAULT_Z) -> DataFrame:
    """Service level that the reorder policy would have reached over the last n_months, per product."""
    t = Tables(spark, base_dir)
    return ops.replenishment_backtest(t.daily_demand, t.supply_terms, n_months, z)
