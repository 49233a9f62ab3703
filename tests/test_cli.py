"""The command-line entry point runs a report end to end."""

from __future__ import annotations

from lakeetl import cli


def test_report_command_writes_parquet(spark, sf_dir, tmp_path):
    out = str(tmp_path / "routes")
    assert cli.main(["report", "booking_hub_traffic", "--tables", sf_dir, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_every_report_is_a_callable_of_session_and_tables():
    assert all(callable(f) for f in cli.REPORTS.values())


def test_forecast_command_reports_the_error(spark, sf_dir, tmp_path, capsys):
    assert cli.main(["forecast-views", "--statistics", f"{sf_dir}/trending_stats.parquet", "--root", str(tmp_path)]) == 0
    assert "unchanged_error" in capsys.readouterr().out


def test_customer_history_command_reports_files_without_date(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    fields = ",".join("x" * 12)
    for name in ("Customers_20150101.csv", "Customers_new.csv"):
        (tmp_path / "in" / name).write_text(f"header\n1,{fields}\n")
    assert cli.main(["refresh-customer-history", "--files", str(tmp_path / "in"), "--root", str(tmp_path / "out")]) == 0
    assert "Customers_new.csv" in capsys.readouterr().out
