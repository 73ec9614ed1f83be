"""Find customer and merchant patterns in card payments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.errors import TillwatchError
from tillwatch.operators.patterns import ChildRule, DeiRule, Rules, UpgradeRule
from tillwatch.plans.erasure import (
    erase_from_lake,
    get_lake_layers,
    list_folders_to_purge,
)
from tillwatch.plans.lakehouse import BATCH_FILES, Lakehouse, Source
from tillwatch.plans.live import run_live
from tillwatch.plans.maintenance import repack_gold
from tillwatch.plans.retraction import retract_load
from tillwatch.plans.views import VIEWS, query_views
from tillwatch.queries import audit, gold, ingest, insights, patterns, silver, streams
from tillwatch.session import build_session
from tillwatch.sinks.catalog import TableNames
from tillwatch.sinks.chunks import CHUNK_ROWS
from tillwatch.sinks.gold import FILE_ROWS, GoldFolder
from tillwatch.sinks.tables import DEFAULT_FILE_BYTES
from tillwatch.sources.existing import LAYERS, ExistingTable

_LAYERS = ("landing", "bronze", "silver", "gold", "audit")


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `tillwatch.queries`, keyed by name."""
    return {
        name: function
        for module in (ingest, silver, patterns, gold, streams, audit, insights)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("must be a whole number of at least 1")
    return int(text)


def _build_lakehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("root", help="folder that holds the layers")
    for layer in _LAYERS:
        parser.add_argument(f"--{layer}", help=f"{layer} folder, if not below the root")
    parser.add_argument(
        "--tidy-every",
        type=_count,
        help="set loaded chunks aside after this many bronze batches",
    )
    parser.add_argument(
        "--named-tables",
        action="store_true",
        help="keep audit table and queue in Spark's catalog",
    )
    parser.add_argument(
        "--audit-table",
        default=TableNames.audit,
        help="catalog name of the audit table",
    )
    parser.add_argument(
        "--queue-table", default=TableNames.queue, help="catalog name of the queue"
    )
    parser.add_argument(
        "--file-rows", type=_count, default=FILE_ROWS, help="detections per gold file"
    )
    parser.add_argument(
        "--repeat-findings",
        action="store_true",
        help="export findings again while they hold",
    )
    rules_group = parser.add_argument_group("rules")
    rules_group.add_argument(
        "--upgrade-min-txns", type=int, default=UpgradeRule.min_txns
    )
    rules_group.add_argument(
        "--upgrade-txn-percentile", type=float, default=UpgradeRule.min_txn_percentile
    )
    rules_group.add_argument(
        "--upgrade-value-percentile",
        type=float,
        default=UpgradeRule.max_value_percentile,
    )
    rules_group.add_argument("--upgrade-least-frequent", action="store_true")
    rules_group.add_argument("--child-min-txns", type=int, default=ChildRule.min_txns)
    rules_group.add_argument(
        "--child-value-limit", type=float, default=ChildRule.value_limit
    )
    rules_group.add_argument(
        "--dei-female-floor", type=int, default=DeiRule.female_floor
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    lakehouse_options = _build_lakehouse_parser()
    source_options = argparse.ArgumentParser(add_help=False)
    source_options.add_argument(
        "source", help="CSV file, or folder of them, with a header"
    )
    source_options.add_argument(
        "--standby", help="copy to use if the source is unreadable or empty"
    )
    source_options.add_argument("--chunk-rows", type=_count, default=CHUNK_ROWS)
    source_options.add_argument(
        "--export-id",
        help="name of this delivery, if others have come under the same path",
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output",
        help="write the whole result there as Parquet instead of showing its start",
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    add_command(
        "run",
        parents=[lakehouse_options, source_options],
        help="take a source through all layers once",
    )
    live_parser = add_command(
        "live",
        parents=[lakehouse_options, source_options],
        help="run all layers side by side",
    )
    live_parser.add_argument("--chunks-per-tick", type=_count, default=1)
    live_parser.add_argument("--tick-seconds", type=float, default=1.0)
    live_parser.add_argument(
        "--speed-up",
        action="store_true",
        help="keep doubling the releases, for a large source",
    )
    live_parser.add_argument(
        "--until-idle",
        action="store_true",
        help="stop once all rows have passed through",
    )
    add_command(
        "export-chunks",
        parents=[lakehouse_options, source_options],
        help="cut a source into the landing folder",
    )
    bronze_parser = add_command(
        "load-bronze", parents=[lakehouse_options], help="load newly landed files"
    )
    bronze_parser.add_argument(
        "--max-files", type=_count, default=BATCH_FILES, help="files per batch"
    )
    bronze_parser.add_argument(
        "--interval-seconds", type=float, default=0, help="least time between batches"
    )
    add_command(
        "load-silver", parents=[lakehouse_options], help="clean new bronze rows"
    )
    add_command(
        "detect",
        parents=[lakehouse_options],
        help="detect over silver and export to gold",
    )
    take_over_parser = add_command(
        "take-over",
        parents=[lakehouse_options],
        help="run the stages that follow an existing table",
    )
    take_over_parser.add_argument("layer", choices=LAYERS)
    take_over_parser.add_argument("table", help="where the table lies")
    take_over_parser.add_argument(
        "--format",
        default=ExistingTable.format,
        help="any format that Spark can stream",
    )
    retract_parser = add_command(
        "retract",
        parents=[lakehouse_options, output_options],
        help="take a load back out of silver and the detector",
    )
    retract_parser.add_argument("load_no", type=int)
    retract_parser.add_argument(
        "--name",
        help="name of this retraction, if the same load has been retracted before",
    )
    erase_parser = add_command(
        "erase",
        parents=[lakehouse_options, output_options],
        help="take customers out of bronze, silver, gold and the queue",
    )
    erase_parser.add_argument(
        "name", help="name of this erasure; the same one finishes it after a stop"
    )
    erase_parser.add_argument(
        "customers", help="text file, or folder of them, with one id per line"
    )
    add_command(
        "superseded",
        parents=[lakehouse_options],
        help="list the folders that compaction has made unnecessary",
    )
    compact_parser = add_command(
        "compact",
        parents=[lakehouse_options],
        help="merge the small files of bronze and silver",
    )
    compact_parser.add_argument("--file-bytes", type=_count, default=DEFAULT_FILE_BYTES)
    repack_parser = add_command(
        "repack",
        parents=[lakehouse_options],
        help="copy gold to a new folder, each finding once",
    )
    repack_parser.add_argument("target")
    add_command(
        "watch",
        parents=[lakehouse_options],
        help="update the jobs' status board and stall alerts",
    )
    add_command(
        "show", parents=[lakehouse_options, output_options], help="look into the layers"
    ).add_argument("view", choices=VIEWS)
    sql_parser = add_command(
        "sql", parents=[lakehouse_options, output_options], help="query the layers"
    )
    sql_parser.add_argument(
        "statement", help=f"Spark SQL over the views {', '.join(VIEWS)}"
    )
    query_parser = add_command(
        "query",
        parents=[output_options],
        help="run a ready-made job over archived tables",
    )
    query_parser.add_argument(
        "name",
        choices=get_builtin_jobs(),
        metavar="name",
        help="see the command `list`",
    )
    query_parser.add_argument("data_dir")
    add_command("list", help="list the ready-made jobs")
    return parser


def _build_lakehouse(args: argparse.Namespace) -> Lakehouse:
    upgrade_rule = UpgradeRule(
        args.upgrade_min_txns,
        args.upgrade_txn_percentile,
        args.upgrade_value_percentile,
        args.upgrade_least_frequent,
    )
    return Lakehouse(
        build_session(),
        args.root,
        **{layer: getattr(args, layer) for layer in _LAYERS},
        rules=Rules(
            upgrade_rule,
            ChildRule(args.child_min_txns, args.child_value_limit),
            DeiRule(args.dei_female_floor),
        ),
        file_rows=args.file_rows,
        repeat_findings=args.repeat_findings,
        names=(
            TableNames(args.audit_table, args.queue_table)
            if args.named_tables
            else None
        ),
        tidy_every=args.tidy_every,
    )


def _build_source(args: argparse.Namespace) -> Source:
    return Source(args.source, args.standby, args.chunk_rows, export_id=args.export_id)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _run_command(args: argparse.Namespace) -> None:
    match args.command:
        case "run":
            _build_lakehouse(args).run_once(_build_source(args))
        case "live":
            rate_options = {
                "chunks_per_tick": args.chunks_per_tick,
                "tick_seconds": args.tick_seconds,
            }
            run_live(
                _build_lakehouse(args),
                _build_source(args),
                speed_up=args.speed_up,
                until_idle=args.until_idle,
                **rate_options,
            )
        case "export-chunks":
            _build_lakehouse(args).export_chunks(_build_source(args))
        case "load-bronze":
            _build_lakehouse(args).load_bronze_paced(
                args.max_files, args.interval_seconds
            )
        case "load-silver":
            _build_lakehouse(args).load_silver()
        case "detect":
            _build_lakehouse(args).export_detections()
        case "compact":
            _build_lakehouse(args).compact(args.file_bytes)
        case "retract":
            _write_or_show(
                retract_load(_build_lakehouse(args), args.load_no, args.name),
                args.output,
            )
        case "erase":
            lake = _build_lakehouse(args)
            customers = lake.spark.read.text(args.customers).toDF("customer")
            _write_or_show(erase_from_lake(lake, customers, args.name), args.output)
            if folders := list_folders_to_purge(get_lake_layers(lake)):
                print(
                    "To complete the erasure, delete these older copies:",
                    *folders,
                    sep="\n",
                )
        case "superseded":
            for folder in _build_lakehouse(args).superseded():
                print(folder)
        case "take-over":
            _build_lakehouse(args).take_over(
                ExistingTable(args.table, args.layer, args.format)
            )
        case "repack":
            gold = _build_lakehouse(args).gold
            repack_gold(
                gold.contents(), GoldFolder(gold.spark, args.target, gold.file_rows)
            )
        case "watch":
            _build_lakehouse(args).watch_jobs()
        case "show":
            _write_or_show(VIEWS[args.view](_build_lakehouse(args)), args.output)
        case "sql":
            _write_or_show(
                query_views(_build_lakehouse(args), args.statement), args.output
            )
        case "query":
            _write_or_show(
                get_builtin_jobs()[args.name](build_session(), args.data_dir),
                args.output,
            )
        case "list":
            for name, job in get_builtin_jobs().items():
                print(f"{name}: {inspect.getdoc(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. On a `TillwatchError`, exit with its message instead of a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    try:
        _run_command(args)
    except TillwatchError as error:
        raise SystemExit(f"tillwatch: {error}") from error
