"""Tests for the CLI and its TOML config file."""

from datetime import date

import pytest

from shelfcast import ForecastConfig, TreeParams
from shelfcast.cli import discover_jobs, main
from tests.support import sale_row, write_input_tables

CONFIG_TOML = """
anchor = 2018-03-09
season_factors = [[4, 0.25]]

[trees]
trees = 5
"""


def test_toml_config_uses_defaults_for_omitted_keys():
    expected = ForecastConfig(
        date(2018, 3, 9), season_factors=((4, 0.25),), trees=TreeParams(5)
    )
    assert ForecastConfig.from_toml(CONFIG_TOML) == expected


@pytest.mark.parametrize(
    "text", ["lags = 4", "no_such_setting = 1", "smoother.noise_variance = 0"]
)
def test_invalid_config_is_rejected(tmp_path, capsys, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(
            ["weekly_sales", str(tmp_path), "--config", str(tmp_path / "settings.toml")]
        )
    assert "settings.toml" in capsys.readouterr().err


def test_job_runs_with_config_and_saves_result(spark, tmp_path):
    (tmp_path / "settings.toml").write_text(CONFIG_TOML)
    data_dir = write_input_tables(
        tmp_path / "in", goods_sale=[sale_row("a", 3, units=2)]
    )
    options = [
        "--config",
        str(tmp_path / "settings.toml"),
        "--save",
        str(tmp_path / "out"),
    ]
    assert main(["weekly_sales", data_dir, *options]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).collect() == [("a", 2, 2)]


def test_job_parameters_are_exposed_as_cli_options(spark, tmp_path, capsys):
    data_dir = write_input_tables(
        tmp_path, goods_sale=[sale_row("a", 0, paid=str(n)) for n in range(1, 11)]
    )
    assert main(["approx_price_quantiles", data_dir, "--percents", "30", "90"]) == 0
    stdout = capsys.readouterr().out
    assert "3.0000" in stdout and "9.0000" in stdout and "5.0000" not in stdout


def test_missing_input_is_reported_without_traceback(spark, tmp_path, caplog):
    assert main(["demand_forecast", str(tmp_path)]) == 1
    assert "neither sku_map.parquet nor sku_map.csv" in caplog.text


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
