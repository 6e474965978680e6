"""Command-line entry points for the scheduled and long-running jobs.

    python -m salesflow load-warehouse --lake L --warehouse W --stores S --products P --load-date D
                               [--first-date F] [--last-date L]
    python -m salesflow init-warehouse --warehouse W --stores S --products P
    python -m salesflow stream --layer bronze|silver|quarantine|all|together --topic T --root R
                               [--stores S --products P] [--kafka-servers H] [--available-now]
    python -m salesflow dashboard --live L --watch-list W [--interval 10] [--refreshes N]

Paths are Parquet datasets (any Hadoop URI).  The session comes from
``SparkSession.builder.getOrCreate()``, so cluster settings are taken from
``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from salesflow.operators import live
from salesflow.plans import live as live_plans
from salesflow.plans import warehouse as warehouse_plans
from salesflow.plans.warehouse_load import load_warehouse
from salesflow.session import use_utc
from salesflow.sources.lake import read_lake
from salesflow.sources.serving import ServingTable
from salesflow.sources.topic import TopicSource
from salesflow.sources.warehouse import JdbcWarehouse, ParquetWarehouse
from salesflow.streaming import jobs
from salesflow.streaming.jobs import JobPaths, StreamSettings
from salesflow.streaming.layers import Layers, start_layers


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salesflow")
    sub = p.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load-warehouse", help="incremental star-schema load from the silver lake")
    load.add_argument("--lake", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--stores", required=True)
    load.add_argument("--products", required=True)
    load.add_argument("--load-date", type=dt.date.fromisoformat, required=True)
    load.add_argument("--first-date", type=dt.date.fromisoformat, help="load sales from this date on")
    load.add_argument("--last-date", type=dt.date.fromisoformat, help="load sales up to this date")

    init = sub.add_parser("init-warehouse", help="create the star tables and load the dimensions")
    init.add_argument("--warehouse", required=True)
    init.add_argument("--stores", required=True)
    init.add_argument("--products", required=True)

    stream = sub.add_parser("stream", help="stream the topic into the lake layers and live metrics")
    stream.add_argument("--layer", choices=["bronze", "silver", "quarantine", "all", "together"], default="all",
                        help="'all' runs a query for each layer, 'together' one query for all")
    stream.add_argument("--topic", required=True, help="topic name (Kafka) or archive path (files)")
    stream.add_argument("--root", required=True, help="folder for sinks and checkpoints")
    stream.add_argument("--stores")
    stream.add_argument("--products")
    stream.add_argument("--kafka-servers", help="bootstrap servers; reads files when absent")
    stream.add_argument("--trigger-seconds", type=int, default=60)
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")

    dash = sub.add_parser("dashboard", help="refresh the live KPIs and ranking on an interval")
    dash.add_argument("--live", required=True, help="serving table or plain Parquet records")
    dash.add_argument("--watch-list", required=True)
    dash.add_argument("--interval", type=float, default=10.0)
    dash.add_argument("--refreshes", type=int)
    return p


def _source(args) -> TopicSource:
    if args.kafka_servers:
        return TopicSource(
            "kafka", options={"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topic}
        )
    return TopicSource("parquet", path=args.topic)


def _warehouse(spark: SparkSession, place: str) -> ParquetWarehouse | JdbcWarehouse:
    """A database for a ``jdbc:`` address, with its user in the address; else a folder."""
    if place.startswith("jdbc:"):
        return JdbcWarehouse(spark, place, {})
    return ParquetWarehouse(spark, place)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = use_utc(spark or SparkSession.builder.appName(f"salesflow-{args.command}").getOrCreate())
    read = spark.read.parquet

    if args.command == "load-warehouse":
        report = load_warehouse(
            spark,
            read_lake(spark, args.lake, args.first_date, args.last_date),
            _warehouse(spark, args.warehouse),
            read(args.stores),
            read(args.products),
            args.load_date,
        )
        report.show(truncate=False)
    elif args.command == "init-warehouse":
        loaded = warehouse_plans.init_warehouse(
            _warehouse(spark, args.warehouse), read(args.stores), read(args.products)
        )
        for table, rows in loaded.items():
            print(f"{table}\t{rows}")
    elif args.command == "stream":
        source, paths = _source(args), JobPaths(args.root)
        settings = StreamSettings(args.trigger_seconds, args.available_now)
        if args.layer == "together":
            target = Layers(spark, paths.sink("layers"))
            checkpoint = paths.checkpoint("layers")
            queries = [
                start_layers(spark, source, read(args.stores), read(args.products), target, checkpoint, settings)
            ]
        elif args.layer == "bronze":
            queries = [
                jobs.start_bronze(
                    spark, source, paths.sink("bronze"), paths.checkpoint("bronze"), settings
                )
            ]
        elif args.layer == "quarantine":
            queries = [
                jobs.start_quarantine(
                    spark, source, paths.sink("quarantine"), paths.checkpoint("quarantine"), settings
                )
            ]
        elif args.layer == "silver":
            queries = [
                jobs.start_silver(
                    spark, source, read(args.stores), read(args.products),
                    paths.sink("silver"), paths.checkpoint("silver"), settings,
                )
            ]
        else:
            serving = ServingTable(spark, paths.sink("serving"))
            if not serving.exists():
                serving.create()
            queries = jobs.start_sales_job(
                spark, source, read(args.stores), read(args.products), paths, serving, settings
            )
        if args.available_now:
            for q in queries:
                q.awaitTermination()
        else:
            spark.streams.awaitAnyTermination()
            for q in queries:
                q.stop()
    elif args.command == "dashboard":
        def view():
            serving = ServingTable(spark, args.live)
            metrics = serving.read() if serving.exists() else read(args.live)
            return live.dashboard_view(live.watched_store_metrics(metrics, read(args.watch_list)))

        live_plans.run_dashboard(
            view, lambda rows: print("\n".join(str(r.asDict()) for r in rows)),
            args.interval, args.refreshes,
        )
    return 0


if __name__ == "__main__":
    sys.exit(main())
