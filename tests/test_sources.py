import datetime as dt
from shelfcast.sources import Tables, read_table
from tests.oracle import rows_of_spark


def test_table_scan_reads_other_formats_with_the_declared_schema(spark, sf_dir, tmp_path):
    stock = Tables(spark, sf_dir).stock_levels
    stock.write.orc(str(tmp_path / "stock_levels.orc"))
    back = read_table(spark, str(tmp_path), "stock_levels", fmt="orc")
    assert back.schema == stock.schema
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(stock))
