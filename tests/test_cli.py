"""Tests for the command-line interface."""

import pytest

from rxmill.cli import discover_commands, main
from tests.support.compare import collect_rows


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert {
        "claims_revenue_job",
        "sales_portfolio",
        "follow_presence",
    } <= discover_commands().keys()
    assert all(name in stdout for name in discover_commands())


def test_requires_data_dir_option(capsys):
    with pytest.raises(SystemExit):
        main(["sales_portfolio"])
    assert "--data-dir" in capsys.readouterr().err


def test_prints_report(spark, clinic_dir, capsys):
    main(["claims_top_hospitals", "--data-dir", clinic_dir, "--top", "1"])
    stdout = capsys.readouterr().out
    assert "south" in stdout
    assert "north" not in stdout


def test_passes_list_and_date_arguments_to_command(spark, small_dir, tmp_path):
    def run_and_read_output(*args):
        path = str(tmp_path / args[0])
        main([*args, "--data-dir", small_dir, "--save-to", path])
        return spark.read.parquet(path)

    portfolio_df = run_and_read_output(
        "sales_portfolio", "--targets", "Dorzumel", "Hexbriva"
    )
    targets_df = portfolio_df.where("drug_type = 'TARGET'").select("drug_name")
    assert sorted(collect_rows(targets_df)) == [("DORZUMEL",), ("HEXBRIVA",)]
    forecast_df = run_and_read_output(
        "sales_demand_forecast", "--first-month", "2024-01-01", "--months", "1"
    )
    assert collect_rows(forecast_df.selectExpr("string(month)").distinct()) == [
        ("2024-01-01",)
    ]
