"""Command-line interface. See ``python -m flatscope --help``; the same arguments work with ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from flatscope.ml.store import ModelStore
from flatscope.plans import runs
from flatscope.plans.history import import_history
from flatscope.plans.training import metric_history
from flatscope.queries import all_queries
from flatscope.session import local_session, session_builder
from flatscope.sources.inputs import Inputs
from flatscope.storage.warehouse import Warehouse
from flatscope.streaming import loads, monitors, valuations
from flatscope.streaming.runner import StreamOptions

_LOAD_STREAMS = {
    "sale-ingest": loads.start_sale_ingest,
    "sale-enrichment": loads.start_sale_enrichment,
    "school-upsert": loads.start_school_upsert,
}
_STREAMS = {
    **_LOAD_STREAMS,
    "monthly-prices": monitors.start_monthly_prices,
    "landing-monitor": monitors.start_landing_monitor,
    "valuations": valuations.start_valuations,
}

# CLI option definitions, keyed by the command parameter they are passed to.
_OPTIONS = {
    "input_dir": {"help": "folder of the landed tables"},
    "warehouse_dir": {"help": "folder of the staging and warehouse tables"},
    "model_dir": {"help": "folder of the saved models"},
    "forest_dir": {
        "help": "Parquet table of a forest's nodes, instead of the landed valuation_forest"
    },
    "stored_pairs": {
        "help": "use the stored pairs instead of measuring to today's amenities",
        "action": "store_true",
    },
    "report_dir": {"help": "folder of the report tables"},
    "output_dir": {"help": "folder for the result"},
    "checkpoint_dir": {"help": "folder in which the stream remembers its progress"},
    "run_date": {
        "help": "the day that the run stands for, as YYYY-MM-DD",
        "type": date.fromisoformat,
    },
    "files_per_batch": {
        "help": "the most landed files that one batch reads",
        "type": int,
    },
    "interval": {
        "help": 'time between batches, such as "5 minutes"; without it the stream catches up and stops'
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    cores = options.pop("local")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flatscope").setLevel(logging.INFO)
    command(
        local_session(cores) if cores else session_builder().getOrCreate(), **options
    )


def run_stream(
    spark: SparkSession,
    name: str,
    input_dir: str,
    warehouse_dir: str,
    model_dir: str | None,
    **pacing,
) -> None:
    """Run a streaming query that writes to the warehouse, resuming from its checkpoint."""
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    start_stream = _STREAMS[name]
    if name in _LOAD_STREAMS:
        import_history(inputs, warehouse)
    if name == "valuations":
        if not model_dir:
            raise SystemExit("The valuations stream needs --model-dir.")
        start_stream = partial(start_stream, store=ModelStore(spark, model_dir))
    start_stream(inputs, warehouse, StreamOptions(**pacing)).awaitTermination()


def run_query(
    spark: SparkSession, name: str, input_dir: str, output_dir: str | None
) -> None:
    """Run a named query on the landing tables and preview the result or write it to a new directory."""
    result_df = all_queries()[name](spark, input_dir)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)


def show_model_history(spark: SparkSession, model_dir: str) -> None:
    """Show holdout metrics for the latest training runs and flag any that degraded."""
    history = metric_history(ModelStore(spark, model_dir))
    history.orderBy(history.version.desc(), "model", "metric").show(90, truncate=False)


def compact_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Compact the small directories appended to the warehouse by daily loads and streams."""
    Warehouse(spark, warehouse_dir).compact()


def list_superseded(spark: SparkSession, warehouse_dir: str) -> None:
    """List warehouse directories that new jobs no longer read, for cleanup under your retention policy."""
    for directory in Warehouse(spark, warehouse_dir).superseded():
        print(directory)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="flatscope", description="Flat resale analytics on Spark."
    )
    parser.add_argument(
        "--local",
        action="store_const",
        const=os.cpu_count(),
        help="run on this machine's cores",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)

    def add_command(
        name: str,
        command: Callable,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ):
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(command),
            description=_docstring_summary(command),
        )
        subparser.set_defaults(command=command)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                required=option in required,
                **_OPTIONS[option],
            )
        return subparser

    load_options = ["input_dir", "warehouse_dir", "run_date"]
    add_command("setup", runs.run_initial_setup, load_options)
    add_command("daily", runs.run_daily, load_options, ["model_dir", "report_dir"])
    add_command("refresh-amenities", runs.run_amenity_refresh, load_options)
    add_command("load-files", runs.run_file_load, ["input_dir", "warehouse_dir"])
    add_command("export-pairs", runs.run_pair_export, ["warehouse_dir", "output_dir"])
    add_command("train", runs.run_model_training, ["warehouse_dir", "model_dir"])
    add_command("model-history", show_model_history, ["model_dir"])
    add_command(
        "validate-forest", runs.run_forest_validation, ["warehouse_dir", "model_dir"]
    )
    add_command(
        "report",
        runs.run_price_report,
        ["warehouse_dir", "report_dir"],
        ["stored_pairs"],
    )
    add_command(
        "train-valuation",
        runs.run_valuation_training,
        ["input_dir", "warehouse_dir", "model_dir"],
    )
    add_command("value", runs.run_valuation, ["input_dir", "model_dir", "output_dir"])
    add_command(
        "value-imported",
        runs.run_imported_valuation,
        ["input_dir", "output_dir"],
        ["forest_dir"],
    )
    add_command("compact", compact_warehouse, ["warehouse_dir"])
    add_command("superseded", list_superseded, ["warehouse_dir"])

    stream_options = ["input_dir", "warehouse_dir", "checkpoint_dir"]
    stream_parser = add_command(
        "stream",
        run_stream,
        stream_options,
        ["model_dir", "files_per_batch", "interval"],
    )
    stream_parser.add_argument("name", choices=_STREAMS)

    query_parser = add_command("query", run_query, ["input_dir"], ["output_dir"])
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {_docstring_summary(func)}"
        for name, func in all_queries().items()
    )
    return parser


def _docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
