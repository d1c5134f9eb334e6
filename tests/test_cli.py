"""The command line runs a named job and saves its result."""

from tillroll import cli


def test_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "business_monthly_profits" in names and "turnover_summary" in names


def test_runs_a_job_and_saves_it(spark, sf0001, tmp_path):
    out = str(tmp_path / "monthly")
    assert cli.main(["business_monthly_profits", sf0001, "--output", out]) == 0
    saved = spark.read.parquet(out)
    assert saved.count() > 0
    assert "total_monthly_profit" in saved.columns


def test_settings_reach_the_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "cashiers")
    assert cli.main(["read_saved_table", sf0001, "--set", "table=receipt_cashiers", "--set",
                     "columns=cashier_name", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["cashier_name"]
