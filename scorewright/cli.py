"""Command-line interface: run ``python -m scorewright <command>``, or pass ``__main__.py`` to spark-submit."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from scorewright import config, jobs, streaming
from scorewright.config import DateRange
from scorewright.metrics import METRICS_BY_NAME, Metric, builtin_metrics
from scorewright.plans import QUERIES
from scorewright.scoring import ranked_standing
from scorewright.session import build_session
from scorewright.settings import Settings, load_settings
from scorewright.sinks import ParquetStore
from scorewright.sources import read_feed
from scorewright.sources.schemas import VERSION

# Streaming job and input feeds per metric. "order_changes" covers all metrics derived from the order change feed.
_STREAMING_METRICS = {
    "customer_rating": (streaming.live_customer_rating, ["ratings"]),
    "reassign_rate": (streaming.live_reassign_rate, ["reassignments", "work_orders"]),
    "cancel_rate": (streaming.live_cancel_rate, ["work_orders"]),
    "plagiarism_rate": (streaming.live_plagiarism_rate, ["reports"]),
    "fine_rate": (streaming.live_fine_rate, ["work_orders", "balance_transactions"]),
    "order_changes": (streaming.live_order_scores, ["order_versions"]),
}
_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    arguments = _build_parser().parse_args(argv)
    settings = load_settings(arguments.settings) if arguments.settings else Settings()
    arguments.run(
        build_session(f"scorewright {arguments.command}"), arguments, settings
    )


def _refresh(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    metrics, dates = _resolve_metrics(arguments, settings)
    store = settings.store.open(spark, arguments.store)
    top_quantile = (
        ranked_standing(metrics) if arguments.ranked else config.DEFAULT_TOP_QUANTILE
    )
    sources = settings.source.open(spark, arguments.source)
    jobs.refresh(sources, store, metrics, dates, arguments.min_obs_count, top_quantile)
    store.summaries().orderBy("metrics_id").show(truncate=False)


def _backfill(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    metrics, dates = _resolve_metrics(arguments, settings)
    store = settings.store.open(spark, arguments.store)
    jobs.backfill(
        settings.source.open(spark, arguments.source),
        store,
        metrics,
        dates,
        arguments.period,
        arguments.min_obs_count,
        ranked_standing(metrics) if arguments.ranked else config.DEFAULT_TOP_QUANTILE,
        resume=arguments.resume,
        include_tail=arguments.include_tail,
    )
    store.summaries().orderBy("metrics_id").show(truncate=False)


def _rebuild(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    sources = settings.source.open(spark, arguments.source)
    store = settings.store.open(spark, arguments.store)
    jobs.rebuild_history(
        sources, store, DateRange(arguments.start), arguments.period, settings.rules
    )


def _stream(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    build_job, tables = _STREAMING_METRICS[arguments.metric]
    metric_names = (
        [arguments.metric]
        if arguments.metric in METRICS_BY_NAME
        else streaming.ORDER_METRICS
    )
    metrics = [METRICS_BY_NAME[name] for name in metric_names]
    store = settings.store.open(spark, arguments.store)
    feeds = {
        name: read_feed(
            spark, name, f"{arguments.feeds}/{name}", arguments.files_per_batch
        )
        for name in tables
    }
    sources = settings.source.open(spark, arguments.source)
    streaming_job = build_job(
        sources,
        arguments.state,
        **feeds,
        dates=DateRange(arguments.start),
        rules=settings.rules,
    )

    listeners = [
        streaming.record_history(store, metrics),
        streaming.keep_summary(store, metrics, arguments.min_obs_count),
    ]
    if arguments.alerts:
        listeners.append(streaming.BandAlerts(spark, arguments.alerts, metrics))
    streaming_job.start(listeners, arguments.every).awaitTermination()


def _import_history(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    ParquetStore(spark, arguments.into).import_history(
        settings.source.open(spark, arguments.source)["score_history"]
    )


def _compact(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    store = settings.store.open(spark, arguments.store)
    target = ParquetStore(spark, arguments.into)
    jobs.compact_history(store.history(), target)
    target.upsert_summaries(store.summaries())


def _query(
    spark: SparkSession, arguments: argparse.Namespace, settings: Settings
) -> None:
    if settings.rules != config.Rules():
        raise ValueError(
            "the ready-made queries apply the default rules; leave [rules] out of their settings"
        )
    sources = settings.source.open(spark, arguments.source)
    if arguments.store:
        history = settings.store.open(spark, arguments.store).history()
        sources = sources.with_tables(score_history=history.select(*VERSION.names))
    result = QUERIES[arguments.name](spark, sources)
    (jobs.publish(result, arguments.output) if arguments.output else result).show(
        truncate=False
    )


def _resolve_metrics(
    arguments: argparse.Namespace, settings: Settings
) -> tuple[list[Metric], dict[int, DateRange]]:
    """Return the selected metrics and their date ranges. ``NAME=START`` overrides the start for that metric."""
    builtin = builtin_metrics(settings.rules, arguments.writer)
    metrics, dates = [], {}
    for metric_spec in arguments.metric or builtin:
        name, _, start = metric_spec.partition("=")
        metric = pkgutil.resolve_name(name) if ":" in name else builtin.get(name)
        if not isinstance(metric, Metric):
            raise ValueError(
                f"{name!r} is neither one of {', '.join(builtin)} nor the module:ATTRIBUTE of a Metric"
            )
        metrics.append(metric)
        default_start = (
            arguments.start or metric.default_dates(arguments.usual_start).start
        )
        dates[metric.metrics_id] = DateRange(
            datetime.fromisoformat(start) if start else default_start, arguments.end
        )
    return metrics, dates


def _parse_duration(text: str) -> timedelta:
    if not (match := re.fullmatch(r"([1-9]\d*)([smhd])", text)):
        raise argparse.ArgumentTypeError(
            f"expected a positive duration such as 30s, 15m, 1h or 7d, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def _build_parser() -> argparse.ArgumentParser:
    settings, source, store, extract = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    settings.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file with rules, table names and credentials",
    )
    source.add_argument(
        "--source",
        required=True,
        help="input tables: a folder, catalog:NAMESPACE or a JDBC URL",
    )
    store.add_argument(
        "--store", required=True, help="result tables: a folder or a JDBC URL"
    )
    extract.add_argument(
        "--metric",
        action="append",
        metavar="NAME[=START]",
        help=f"{', '.join(METRICS_BY_NAME)} or module:ATTRIBUTE; can be repeated (default: all built-in metrics)",
    )
    extract.add_argument(
        "--start",
        type=datetime.fromisoformat,
        help="default: 2017 to refresh, 2018 to backfill",
    )
    extract.add_argument(
        "--ranked",
        action="store_true",
        help="store each writer's real standing as top_quantile",
    )
    extract.add_argument(
        "--end", type=datetime.fromisoformat, help="first day to leave out"
    )
    extract.add_argument(
        "--writer",
        action="append",
        type=int,
        default=[],
        metavar="ID",
        help="rate these writers, active or not",
    )

    parser = argparse.ArgumentParser(
        prog="scorewright", description="Score the writers of an order marketplace."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "refresh",
        parents=[settings, source, store, extract],
        help="score all observations and store what changed",
    )
    command.set_defaults(run=_refresh, usual_start=config.REFRESH_START)
    command.add_argument(
        "--min-obs-count", type=int, help="cohort minimum (default: each metric's own)"
    )

    command = commands.add_parser(
        "backfill",
        parents=[settings, source, store, extract],
        help="replay the past period by period",
    )
    command.set_defaults(run=_backfill, usual_start=config.SCORING_START)
    command.add_argument(
        "--min-obs-count", type=int, default=config.BACKFILL_MIN_OBS_COUNT
    )
    command.add_argument(
        "--period",
        type=_parse_duration,
        default=config.REPLAY_PERIOD,
        help="such as 1h or 7d",
    )
    command.add_argument(
        "--include-tail",
        action="store_true",
        help="also score what follows the last cutoff",
    )
    command.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="replay what is stored again",
    )

    command = commands.add_parser(
        "rebuild",
        parents=[settings, source, store],
        help="replay the past from what was known at each cutoff",
    )
    command.set_defaults(run=_rebuild)
    command.add_argument(
        "--start", type=datetime.fromisoformat, default=config.SCORING_START
    )
    command.add_argument(
        "--period",
        type=_parse_duration,
        default=config.REPLAY_PERIOD,
        help="such as 1h or 7d",
    )

    command = commands.add_parser(
        "stream",
        parents=[settings, source, store],
        help="follow one metric as rows arrive",
    )
    command.set_defaults(run=_stream)
    command.add_argument("--metric", required=True, choices=_STREAMING_METRICS)
    command.add_argument(
        "--feeds",
        required=True,
        help="folder in which files arrive, under each table's name",
    )
    command.add_argument(
        "--state",
        required=True,
        help="folder for this stream's progress and current scores",
    )
    command.add_argument(
        "--start", type=datetime.fromisoformat, default=config.SCORING_START
    )
    command.add_argument(
        "--min-obs-count", type=int, default=config.BACKFILL_MIN_OBS_COUNT
    )
    command.add_argument(
        "--every",
        type=_parse_duration,
        help="keep running (default: stop when caught up)",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--alerts", help="folder for alerts on writers who enter the worst fifth"
    )

    command = commands.add_parser(
        "import-history",
        parents=[settings, source],
        help="start a store from the source's score_history table",
    )
    command.set_defaults(run=_import_history)
    command.add_argument("--into", required=True, help="folder of the new store")

    command = commands.add_parser(
        "compact",
        parents=[settings, store],
        help="copy a store without the versions that record no change",
    )
    command.set_defaults(run=_compact)
    command.add_argument("--into", required=True, help="folder of the new store")

    command = commands.add_parser(
        "query",
        parents=[settings, source],
        help="run a ready-made query",
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query).splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(run=_query)
    command.add_argument("name", choices=QUERIES, metavar="NAME")
    command.add_argument(
        "--store",
        help="result tables whose history to read instead of the source's score_history",
    )
    command.add_argument("--output", help="folder in which to publish the whole result")
    return parser
