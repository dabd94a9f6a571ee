from shelfcast.__main__ import main


def test_runs_a_job_with_parameters(spark, sf_dir, tmp_path):
    out = str(tmp_path / "risk")
    main(["risk_ranking", sf_dir, "--out", out, "--param", "category=Toys"])
    rows = spark.read.parquet(out).collect()
    assert rows and {r.category for r in rows} == {"Toys"}
