"""Command-line interface with one subcommand per job."""

import argparse
import csv
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators import order_reports
from tillwright.operators.catalog import CHUNK_ROWS, CatalogRules
from tillwright.operators.cells import MAX_CELLS
from tillwright.operators.commands import SEARCH, get_valid_commands
from tillwright.operators.sales import SALES_START
from tillwright.operators.search import DEFAULT_TOP_K
from tillwright.operators.word_search import learn_lexicon
from tillwright.plans.catalog_export import export_catalog
from tillwright.plans.catalog_publish import publish_catalog
from tillwright.plans.chat_orders import store_chat_orders
from tillwright.plans.full_refresh import refresh_from_warehouse
from tillwright.plans.index_build import SearchStore, build_search_index
from tillwright.plans.product_search import answer_requests, answer_texts
from tillwright.plans.warehouse_extract import extract_warehouse
from tillwright.queries import catalog, orders, search, shopping, warehouse
from tillwright.session import build_session
from tillwright.sources.database import Database
from tillwright.sources.order_store import OrderStore
from tillwright.sources.scratch import scratch_scope
from tillwright.sources.tables import Tables, read_table
from tillwright.streaming.runner import read_stream
from tillwright.streaming.session_state import DEFAULT_LATENESS
from tillwright.streaming.sessions import SessionJob, orders_into

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], DataFrame | None]

QUERIES = {
    name: query
    for module in (warehouse, catalog, search, shopping, orders)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwright").setLevel(logging.INFO)
    spark = build_session(master=arguments.master)
    with scratch_scope(spark):
        report_df = arguments.job(spark, arguments)
        if report_df is not None and arguments.save:
            report_df.write.parquet(arguments.save)
        elif report_df is not None:
            _print_report(report_df)


def _print_report(report_df: DataFrame) -> None:
    """Print all rows as TSV without truncation, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    return QUERIES[arguments.name](spark, arguments.tables)


def _extract(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Extract the warehouse tables from a database or another directory."""
    if arguments.tables:
        return extract_warehouse(Tables(spark, arguments.tables), arguments.output)
    connection_config = json.loads(arguments.connection.read_text(encoding="utf-8"))
    return extract_warehouse(Database(spark, **connection_config), arguments.output)


def _export_catalog(spark: SparkSession, arguments: Arguments) -> None:
    """Export the warehouse's sales catalog as chunked CSV."""
    export_catalog(
        Tables(spark, arguments.tables),
        arguments.output,
        _build_catalog_rules(arguments),
        arguments.chunk_rows,
    )


def _publish_catalog(spark: SparkSession, arguments: Arguments) -> None:
    """Clean catalog CSV files and publish them as Parquet."""
    publish_catalog(spark, arguments.csv, arguments.output, arguments.layout)


def _learn_words(spark: SparkSession, arguments: Arguments) -> None:
    """Learn a lexicon that maps search terms to catalog terms from a command log."""
    searches_df = get_valid_commands(
        read_table(spark, arguments.log, "chat_commands"), SEARCH
    )
    learn_lexicon(searches_df).write.parquet(arguments.output)


def _build_index(spark: SparkSession, arguments: Arguments) -> None:
    """Clean catalog CSV files and publish the search tables."""
    lexicon_df = spark.read.parquet(arguments.lexicon) if arguments.lexicon else None
    build_search_index(
        spark,
        arguments.csv,
        arguments.output,
        layout=arguments.layout,
        max_cells=arguments.cells,
        lexicon=lexicon_df,
    )


def _refresh(spark: SparkSession, arguments: Arguments) -> None:
    """Export, clean and index the warehouse's catalog, resuming any interrupted run."""
    source = Tables(spark, arguments.tables)
    refresh_from_warehouse(
        source,
        arguments.output,
        _build_catalog_rules(arguments),
        chunk_rows=arguments.chunk_rows,
    )


def _find(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run text queries against the published search tables."""
    rows = [
        (query_id, text, arguments.top_k)
        for query_id, text in enumerate(arguments.texts, start=1)
    ]
    requests_df = spark.createDataFrame(
        rows, "query_id bigint, query_text string, top_k int"
    )
    results_df = answer_texts(
        SearchStore(spark, arguments.published), requests_df, probes=arguments.probes
    )
    return results_df.orderBy("query_id", "rank")


def _answer_requests(spark: SparkSession, arguments: Arguments) -> None:
    """Write a JSON response for every encoded search request."""
    products_df = read_table(spark, arguments.products, "product_store")
    answer_requests(
        products_df,
        read_table(spark, arguments.requests, "search_requests"),
        arguments.output,
    )


def _chat_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Replay a command log into the order store."""
    log_df = read_table(spark, arguments.log, "chat_commands")
    store = OrderStore(spark, arguments.store)
    store_chat_orders(
        log_df,
        store,
        arguments.seller_contact,
        arguments.whole_word,
        arguments.link_base,
    )


def _stream_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Stream command files from a directory and write their orders to the order store."""
    store = OrderStore(spark, arguments.store)
    lateness = timedelta(seconds=arguments.lateness_seconds)
    sink = orders_into(store, arguments.seller_contact, link_base=arguments.link_base)
    job = SessionJob(spark, sink, arguments.checkpoint, lateness, arguments.whole_word)
    job.run(read_stream(spark, arguments.inbox, "chat_commands"), arguments.interval)


def _load_orders(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a batch of order writes to the order store."""
    store = OrderStore(spark, arguments.store)
    store.apply_writes(read_table(spark, arguments.writes, "order_writes"))
    store.update_indexes()


def _list_orders(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the stored orders, newest first."""
    return order_reports.order_listing(
        OrderStore(spark, arguments.store).read()
    ).orderBy("position")


def _show_orders(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Look up stored orders by ID and show their details."""
    requests_df = spark.createDataFrame(
        list(enumerate(arguments.ids, start=1)), "command_id bigint, order_id string"
    )
    order_lines_df = order_reports.lookup_order_lines(
        requests_df, OrderStore(spark, arguments.store).read()
    )
    return order_lines_df.orderBy("command_id", "line_no")


def _order_stats(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Report the order count, sales and average order value of the stored orders."""
    return order_reports.compute_order_stats(
        OrderStore(spark, arguments.store).read(), arguments.today
    )


def _audit(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Audit the published search tables and the order store, and show the latest order's items."""
    items_df = SearchStore(spark, arguments.published).current().items()
    return order_reports.audit_stores_with_latest_order(
        items_df, OrderStore(spark, arguments.store).read()
    ).orderBy("line_no")


def _build_catalog_rules(arguments: Arguments) -> CatalogRules:
    return CatalogRules(arguments.as_of, arguments.sales_start)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwright", description="Retail data jobs for Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write a report as a new Parquet table instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Job, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    add_job("query", _query, "tables").add_argument("name", choices=sorted(QUERIES))

    source_group = add_job("extract", _extract, "output").add_mutually_exclusive_group(
        required=True
    )
    source_group.add_argument("--tables", metavar="PATH")
    source_group.add_argument(
        "--connection",
        type=Path,
        help="JSON file with the JDBC url, options and relations",
    )

    add_job("learn-words", _learn_words, "log", "output")
    export_parser = add_job("export-catalog", _export_catalog, "tables", "output")
    publish_parser = add_job("publish-catalog", _publish_catalog, "csv", "output")
    index_parser = add_job("build-index", _build_index, "csv", "output")
    index_parser.add_argument(
        "--cells",
        type=int,
        default=MAX_CELLS,
        help="the most cells of the vector index",
    )
    index_parser.add_argument(
        "--lexicon", metavar="PATH", help="a table that learn-words wrote"
    )
    for subparser in (publish_parser, index_parser):
        subparser.add_argument("--layout", choices=["feed", "export"], default="feed")
    for subparser in (export_parser, add_job("refresh", _refresh, "tables", "output")):
        subparser.add_argument("--as-of", type=datetime.fromisoformat, required=True)
        subparser.add_argument(
            "--sales-start", type=datetime.fromisoformat, default=SALES_START
        )
        subparser.add_argument("--chunk-rows", type=int, default=CHUNK_ROWS)

    find_parser = add_job("find", _find, "published")
    find_parser.add_argument("texts", nargs="+")
    find_parser.add_argument("--top-k", type=int, default=DEFAULT_TOP_K)
    find_parser.add_argument(
        "--probes", type=int, help="how many index cells to search"
    )
    add_job("answer-requests", _answer_requests, "products", "requests", "output")

    replay_parser = add_job("chat-orders", _chat_orders, "log", "store")
    stream_parser = add_job(
        "stream-orders", _stream_orders, "inbox", "store", "checkpoint"
    )
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" for instance'
    )
    stream_parser.add_argument(
        "--lateness-seconds", type=float, default=DEFAULT_LATENESS.total_seconds()
    )
    for subparser in (replay_parser, stream_parser):
        subparser.add_argument("--seller-contact", required=True)
        subparser.add_argument(
            "--link-base",
            metavar="URL",
            help="write receipts, with links that start so",
        )
        subparser.add_argument(
            "--whole-word",
            action="store_true",
            help="a word inside another confirms no order",
        )

    add_job("load-orders", _load_orders, "writes", "store")
    add_job("list-orders", _list_orders, "store")
    add_job("show-orders", _show_orders, "store").add_argument("ids", nargs="+")
    add_job("order-stats", _order_stats, "store").add_argument(
        "--today", type=date.fromisoformat, default=date.today()
    )
    add_job("audit", _audit, "published", "store")
    return parser
