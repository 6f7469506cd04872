"""The ``vaultmart`` command: loads, streams and queries for a scheduler or a shell."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from vaultmart.operators.validation import ContractError
from vaultmart.plans import elt, upkeep
from vaultmart.plans.erasure import erase_accounts
from vaultmart.quality.anomalies import DEFAULT_THRESHOLDS, AnomalyLimits
from vaultmart.quality.foreign_keys import audit_summary
from vaultmart.quality.metrics import alert_states, exposition_text
from vaultmart.query_catalog import discover_queries
from vaultmart.schemas import TABLES
from vaultmart.session import build_session
from vaultmart.sources.tables import RAW_LINES_DDL, read_parquet
from vaultmart.staging.cleaning import clean
from vaultmart.staging.psa import stage
from vaultmart.storage.warehouse import Warehouse
from vaultmart.streaming import ingestion, live_figures, live_lines, monitoring
from vaultmart.vault.withdrawal import withdraw_deliveries

MAX_DISPLAY_ROWS = 100

STREAMS = {
    "file-landing": ingestion.start_file_landing,
    "staging": ingestion.start_psa_append,
    "vault": ingestion.start_vault_load,
    "live-figures": partial(
        live_lines.start_live_lines, followers=live_figures.ALL_DOWNSTREAM_HANDLERS
    ),
    "feed-gauges": monitoring.start_feed_gauges,
    "anomaly-alerts": monitoring.start_anomaly_alerts,
}


def load(arguments: argparse.Namespace) -> None:
    """Load delivered lines through all layers and publish the metrics."""
    warehouse = _open_warehouse(arguments)
    options = elt.LoadOptions(
        strict=arguments.strict,
        drop_duplicates=arguments.drop_duplicates,
        incremental=arguments.incremental,
        limits=_build_anomaly_limits(arguments),
    )
    if arguments.csv:
        elt.run_load_from_files(warehouse, arguments.csv, arguments.run_time, options)
    else:
        raw = read_parquet(warehouse.spark, arguments.parquet, RAW_LINES_DDL)
        elt.run_load(warehouse, raw, arguments.run_time, options)


def rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild the star schema, the quality tables and the metrics from the stored vault."""
    warehouse = _open_warehouse(arguments, holding="hub_invoice")
    months = arguments.months or ([] if arguments.incremental else None)
    elt.rebuild_from_vault(
        warehouse, arguments.run_time, _build_anomaly_limits(arguments), months
    )


def audit(arguments: argparse.Namespace) -> None:
    """Count the faults of the vault and the star schema, by table and kind."""
    findings = audit_summary(_open_warehouse(arguments, holding="hub_invoice"))
    _write_or_show(findings.orderBy("table_name", "problem"), arguments.output)


def repair(arguments: argparse.Namespace) -> None:
    """Repair the vault in place and rebuild everything that follows from it."""
    warehouse = _open_warehouse(arguments, holding="hub_invoice")
    upkeep.repair_warehouse(
        warehouse, arguments.run_time, _build_anomaly_limits(arguments)
    )


def resend(arguments: argparse.Namespace) -> None:
    """Repair the quarantined lines that can be repaired, and load them."""
    warehouse = _open_warehouse(arguments, holding="psa_quarantine")
    options = elt.LoadOptions(incremental=True, limits=_build_anomaly_limits(arguments))
    print(
        upkeep.reload_quarantine(warehouse, arguments.run_time, options).count(),
        "lines resent",
    )


def withdraw(arguments: argparse.Namespace) -> None:
    """Back the deliveries of a period out of a streamed vault, and rebuild."""
    warehouse = _open_warehouse(arguments, holding="hub_invoice")
    reader = warehouse.spark.read.schema(RAW_LINES_DDL).option(
        "recursiveFileLookup", "true"
    )
    history = stage(clean(reader.parquet(arguments.deliveries)), run_time=None)
    withdraw_deliveries(warehouse, history, arguments.start, arguments.end)
    elt.rebuild_from_vault(
        warehouse, arguments.run_time, _build_anomaly_limits(arguments)
    )


def erase(arguments: argparse.Namespace) -> None:
    """Erase the accounts without a delivery since a cutoff; print the old folders to delete."""
    warehouse = _open_warehouse(arguments, holding="hub_customer")
    limits = _build_anomaly_limits(arguments)
    print(
        *erase_accounts(warehouse, arguments.cutoff, arguments.run_time, limits),
        sep="\n",
    )


def alerts(arguments: argparse.Namespace) -> None:
    """Show which alerts the newest quality check raised, continued or resolved."""
    _write_or_show(
        alert_states(_open_warehouse(arguments, holding="alert_episodes")),
        arguments.output,
    )


def stream(arguments: argparse.Namespace) -> None:
    """Process what arrives in an inbox folder."""
    start = STREAMS[arguments.name]
    start(
        _open_warehouse(arguments), arguments.inbox, arguments.every
    ).awaitTermination()


def metrics(arguments: argparse.Namespace) -> None:
    """Print the published gauges in the text format of metric collectors."""
    print(
        exposition_text(_open_warehouse(arguments, holding="metrics").read("metrics")),
        end="",
    )


def compact(arguments: argparse.Namespace) -> None:
    """Rewrite a table into few files, and print the folders that it no longer uses."""
    table = _open_warehouse(arguments, holding=arguments.table)[arguments.table]
    table.compact()
    print(*table.unused_folders(), sep="\n")


def sql(arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of a warehouse."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(arguments.statement), arguments.output)


def query(arguments: argparse.Namespace) -> None:
    """Run a named report, check or model."""
    run = discover_queries()[arguments.name]
    _write_or_show(
        run(build_session(arguments.master), arguments.path), arguments.output
    )


def queries(arguments: argparse.Namespace) -> None:
    """List the named queries."""
    for name, run in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(run).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Input that breaks a contract ends it with a message and exit status 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("vaultmart").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ContractError as error:
        raise SystemExit(f"vaultmart: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vaultmart", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, on_warehouse: bool = True) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, buckets=None)
        if on_warehouse:
            subparser.add_argument("warehouse", help="root folder of the warehouse")
        return subparser

    loading = command(load)
    source = loading.add_mutually_exclusive_group(required=True)
    source.add_argument("--csv", help="folder of delivered CSV files")
    source.add_argument("--parquet", help="Parquet table of raw lines")
    loading.add_argument(
        "--strict", action="store_true", help="stop if any line is rejected"
    )
    loading.add_argument(
        "--drop-duplicates", action="store_true", help="stage each line once"
    )
    rebuilding = command(rebuild)
    rebuilding.add_argument(
        "--months", nargs="+", metavar="yyyy-MM", help="these and changed ones"
    )
    repairing = command(repair)
    resending = command(resend)
    withdrawing = command(withdraw)
    withdrawing.add_argument(
        "deliveries", help="folder with all deliveries, as Parquet"
    )
    withdrawing.add_argument(
        "start", type=datetime.fromisoformat, help="first moment to withdraw"
    )
    withdrawing.add_argument(
        "end", type=datetime.fromisoformat, help="first moment to keep"
    )
    erasing = command(erase)
    erasing.add_argument("cutoff", type=datetime.fromisoformat, help="in UTC")

    streaming = command(stream)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument("inbox", help="folder in which deliveries appear")
    streaming.add_argument(
        "--every", help="keep running, with a batch every '10 minutes' or so"
    )

    command(metrics)
    command(compact).add_argument("table", choices=TABLES, metavar="table")
    asking = command(sql)
    asking.add_argument("statement")
    querying = command(query, on_warehouse=False)
    querying.add_argument("name", choices=discover_queries(), metavar="name")
    querying.add_argument("path", help="a data folder or a warehouse")
    command(queries, on_warehouse=False)

    now = datetime.now(UTC).replace(microsecond=0)
    for timed in (loading, rebuilding, repairing, resending, withdrawing, erasing):
        timed.add_argument(
            "--run-time", type=datetime.fromisoformat, default=now, help="in UTC"
        )
        timed.add_argument(
            "--max-missing-ratio",
            type=float,
            default=DEFAULT_THRESHOLDS.max_missing_ratio,
            help="alert above this many lines without a customer per line with one",
        )
    for building in (loading, rebuilding):
        building.add_argument(
            "--incremental", action="store_true", help="changed months only"
        )
    for filling in (loading, streaming):
        filling.add_argument(
            "--buckets", type=int, help="fix the bucket count of the vault"
        )
    for answering in (asking, querying, command(audit), command(alerts)):
        answering.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _open_warehouse(
    arguments: argparse.Namespace, holding: str | None = None
) -> Warehouse:
    """The named warehouse. Asking for a table that it must hold catches a mistyped path."""
    warehouse = Warehouse(
        build_session(arguments.master), arguments.warehouse, arguments.buckets
    )
    if holding and holding not in warehouse:
        raise SystemExit(f"vaultmart: {arguments.warehouse} has no table {holding}")
    return warehouse


def _build_anomaly_limits(arguments: argparse.Namespace) -> AnomalyLimits:
    return AnomalyLimits(max_missing_ratio=arguments.max_missing_ratio)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
