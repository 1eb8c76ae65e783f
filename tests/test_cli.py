"""Tests for the CLI commands, run in sequence as a scheduler would run them."""

import pytest

from flatscope.cli import main
from flatscope.queries import all_queries
from flatscope.storage.versions import latest_version, read_published
from flatscope.storage.warehouse import Warehouse
from tests.support import RUN_DATE, assert_same_rows, local, run_named_query


@pytest.fixture
def run(spark, small_input, tmp_path):
    """Return a function that runs a CLI command with test values for the named options."""
    option_values = {"input-dir": small_input, "run-date": RUN_DATE}

    def run_command(command: str, *options: str) -> None:
        main(
            [
                *command.split(),
                *(
                    f"--{option}={option_values.get(option, tmp_path / option)}"
                    for option in options
                ),
            ]
        )

    return run_command


def test_daily_run_trains_models_and_publishes_report(
    spark, small_input, tmp_path, run, capsys
):
    run("daily", "input-dir", "warehouse-dir", "run-date", "model-dir", "report-dir")
    results_dir = str(tmp_path / "model-dir" / "results")
    expected_counts = {
        "metrics": 9,
        "linear_importance": 18,
        "forest_importance": 18,
        "linear_summary": 1,
    }
    n_rows = read_published(spark, results_dir, "metrics").first().n_rows
    expected_counts |= {"linear_predictions": n_rows, "forest_predictions": n_rows}
    assert {
        name: read_published(spark, results_dir, name).count()
        for name in expected_counts
    } == expected_counts

    def count_reported_sales() -> int:
        return (
            read_published(spark, str(tmp_path / "report-dir"), "monthly_price_trend")
            .groupBy()
            .sum("n")
            .first()[0]
        )

    dated_sales_count = len(
        run_named_query(small_input, "sales_after_daily_run")[
            "transaction_month"
        ].drop_null()
    )
    assert count_reported_sales() == dated_sales_count
    assert (
        len(
            list(
                local(latest_version(spark, str(tmp_path / "report-dir")).path).glob(
                    "[a-z]*"
                )
            )
        )
        == 16
    )

    run("load-files", "input-dir", "warehouse-dir")
    run("daily", "input-dir", "warehouse-dir", "run-date")
    run("report", "warehouse-dir", "report-dir")
    flats_df = Warehouse(spark, str(tmp_path / "warehouse-dir")).flats.read()
    assert (
        count_reported_sales()
        == flats_df.dropna(subset="transaction_month").count()
        > dated_sales_count
    )

    run("export-pairs", "warehouse-dir", "output-dir")
    exported_df = spark.read.csv(
        latest_version(spark, str(tmp_path / "output-dir")).path, header=True
    )
    assert (
        exported_df.count()
        == flats_df.groupBy().sum("num_mrt_within_radius").first()[0]
    )

    run("superseded", "warehouse-dir")
    assert "int_resale_prices/000001" in capsys.readouterr().out


def test_query_command_prints_or_writes_results(
    spark, small_input, tmp_path, run, capsys
):
    run("query busiest_towns", "input-dir")
    assert (
        run_named_query(small_input, "busiest_towns")["town"][0].as_py()
        in capsys.readouterr().out
    )
    run("query busiest_towns", "input-dir", "output-dir")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "output-dir")),
        run_named_query(small_input, "busiest_towns"),
    )


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.splitlines())


def test_exits_when_required_directory_options_are_missing(run):
    with pytest.raises(SystemExit):
        run("daily", "input-dir", "run-date")
    with pytest.raises(SystemExit, match="--model-dir"):
        run("stream valuations", "input-dir", "warehouse-dir", "checkpoint-dir")
