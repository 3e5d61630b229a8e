"""Command-line interface for running individual pipeline stages, the full load and predefined queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeloom import __version__
from lakeloom.errors import LoadError
from lakeloom.frames import create_local_df
from lakeloom.jobs.bronze import run_bronze
from lakeloom.jobs.export import BATCH_SIZE, export_graph
from lakeloom.jobs.full_load import refresh_layers, run_full_load
from lakeloom.jobs.grants import grant_read_access
from lakeloom.jobs.graph import run_graph
from lakeloom.jobs.reconciliation import reconcile_graph, reconcile_layers
from lakeloom.jobs.silver import run_silver
from lakeloom.model.call_center import CALL_CENTER
from lakeloom.model.insurance import INSURANCE
from lakeloom.model.rules import RuleSet
from lakeloom.operators.browse import PATH_ORDER, get_first_paths
from lakeloom.operators.integrity import audit_relationships
from lakeloom.operators.keys import ModelKeys
from lakeloom.operators.neighbourhood import find_two_hop_edges, with_endpoints
from lakeloom.plans.catalog import QUERIES
from lakeloom.session import build_session
from lakeloom.sources import feeds
from lakeloom.sources.graph_store import GraphStore
from lakeloom.sources.lakehouse import BRONZE, SILVER, Lakehouse
from lakeloom.sources.landing import LINES_SCHEMA
from lakeloom.sources.logs import AuditLog
from lakeloom.streaming.ingest import BronzeIngest

log = logging.getLogger(__name__)

MODELS = {"insurance": INSURANCE, "call-center": CALL_CENTER}
MAX_DISPLAY_ROWS = 100
ALL_RULES = "all"

Command = Callable[[SparkSession, Namespace], None]


def bronze(spark: SparkSession, options: Namespace) -> None:
    """Replace the bronze tables from the CSV folders and count them."""
    _show_results(
        run_bronze(
            _open_lakehouse(spark, options),
            _build_feeds(options, feeds.TEXT),
            options.keep_going,
        )
    )


def silver(spark: SparkSession, options: Namespace) -> None:
    """Replace the silver tables from bronze."""
    _show_results(
        run_silver(
            _open_lakehouse(spark, options),
            MODELS[options.model],
            _build_rule_set(options),
        )
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Audit the relationships between the silver tables, without loading the graph."""
    _show_results(audit_relationships(_load_silver_keys(spark, options)))


def graph(spark: SparkSession, options: Namespace) -> None:
    """Merge the silver tables into the graph, unless a one-to-one relationship is broken."""
    model = MODELS[options.model]
    lake = _open_lakehouse(spark, options)
    result = run_graph(
        model,
        lake.tables(SILVER, model.table_names),
        GraphStore(spark, options.graph),
        AuditLog(lake),
    )
    _show_results(result.nodes, result.edges)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Run bronze and silver in order."""
    rule_set = _build_rule_set(options)
    sources = _build_feeds(options, feeds.TEXT if rule_set else feeds.DECLARED)
    _show_results(
        *refresh_layers(
            MODELS[options.model], sources, _open_lakehouse(spark, options), rule_set
        )
    )


def load(spark: SparkSession, options: Namespace) -> None:
    """Run bronze, silver and graph in order. After a failure, run it again."""
    rule_set = _build_rule_set(options)
    store = GraphStore(spark, options.graph)
    sources = _build_feeds(options, feeds.TEXT if rule_set else feeds.DECLARED)
    report = run_full_load(
        MODELS[options.model], sources, _open_lakehouse(spark, options), store, rule_set
    )
    _show_results(report.bronze, report.silver, report.graph.nodes, report.graph.edges)


def trail(spark: SparkSession, options: Namespace) -> None:
    """Show the latest records of the audit log: what each run wrote, and where it stopped."""
    _show_results(
        AuditLog(_open_lakehouse(spark, options))
        .read()
        .orderBy("run_no", "start_time", ascending=False)
    )


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Append the lines that have landed since the last run to the streamed bronze data."""
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(options.lines)
    BronzeIngest(spark, options.to).start(lines).awaitTermination()


def counts(spark: SparkSession, options: Namespace) -> None:
    """Count the rows of a layer's tables, changing none of them."""
    _show_results(
        _open_lakehouse(spark, options).row_counts(
            options.layer, MODELS[options.model].table_names
        )
    )


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Fail unless every bronze row is in silver or recorded as removed."""
    _show_results(
        reconcile_layers(
            _open_lakehouse(spark, options), MODELS[options.model].entities
        )
    )


def verify(spark: SparkSession, options: Namespace) -> None:
    """Fail unless the graph has every node and edge of silver, and count those that silver no longer supports."""
    _show_results(
        reconcile_graph(
            _load_silver_keys(spark, options), GraphStore(spark, options.graph)
        )
    )


def browse(spark: SparkSession, options: Namespace) -> None:
    """Show the first edges of the graph with the properties of their nodes."""
    store = GraphStore(spark, options.graph)
    edges = store.edges()
    filters = {
        "src_label": options.from_label,
        "rel_type": options.type,
        "dst_label": options.to_label,
    }
    for column, value in filters.items():
        edges = edges.filter(edges[column] == value) if value else edges
    _show_results(get_first_paths(store.nodes(), edges, MAX_DISPLAY_ROWS))


def nodes(spark: SparkSession, options: Namespace) -> None:
    """Show the first stored nodes of a label with their properties."""
    nodes_df = GraphStore(spark, options.graph).nodes()
    _show_results(nodes_df.filter(nodes_df.label == options.label).orderBy("id"))


def expand(spark: SparkSession, options: Namespace) -> None:
    """Show the edges within two hops of one stored node, the nearest first, with the properties of their nodes."""
    store = GraphStore(spark, options.graph)
    edges = find_two_hop_edges(
        store.edges(),
        create_local_df(
            spark, [(options.label, options.id)], "label string, id string"
        ),
    )
    _show_results(
        with_endpoints(edges, store.nodes(), "properties").orderBy("hop", *PATH_ORDER)
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the graph as load payloads for a graph database."""
    print(
        export_graph(GraphStore(spark, options.graph), options.to, options.batch_size)
    )


def grant(spark: SparkSession, options: Namespace) -> None:
    """Record the read access to the shared silver tables that users still lack."""
    users = create_local_df(
        spark, [(user,) for user in options.users], "principal string"
    )
    _show_results(
        grant_read_access(
            _open_lakehouse(spark, options), spark.read.parquet(options.grants), users
        )
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query on a folder of extracts."""
    result = QUERIES[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show_results(result)


def _table_and_folder(argument: str) -> tuple[str, str]:
    table, path = argument.split("=", 1)
    return table, path


OPTIONS = {
    "--lake": {
        "required": True,
        "help": "root folder of the bronze, silver and framework tables",
    },
    "--prefix": {
        "default": "",
        "help": "put before the layers' schema names, such as 'main.claims_'",
    },
    "--model": {
        "choices": MODELS,
        "default": "insurance",
        "help": "the entities and relationships to load",
    },
    "--raw": {
        "help": "folder that holds one CSV folder per table, under the table's name"
    },
    "--source": {
        "action": "append",
        "default": [],
        "type": _table_and_folder,
        "metavar": "TABLE=FOLDER",
        "help": "a table's own CSV folder, in place of the one below --raw; may be repeated",
    },
    "--types": {
        "choices": (feeds.TEXT, feeds.DECLARED, feeds.INFERRED),
        "help": "bronze column types: by default text, or declared if silver follows at once without rules; "
        "only undeclared columns are ever inferred",
    },
    "--multi-line": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE",
        "help": "tables whose quoted values may hold line breaks; each of their files is read by one task",
    },
    "--partitions": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN",
        "help": "columns in COLUMN=value folders",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "try every source, and fail only at the end",
    },
    "--enforce-rules": {
        "action": "store_true",
        "help": "promote only the rows that pass the quality rules",
    },
    "--rules": {
        "nargs": "+",
        "choices": (*RuleSet.NAMES, ALL_RULES),
        "help": "enforce the rules, and these as well",
    },
    "--graph": {"required": True, "help": "root folder of the graph"},
    "--type": {"help": "only edges of this type, such as OWNS"},
    "--from-label": {"help": "only edges from nodes with this label"},
    "--to-label": {"help": "only edges to nodes with this label"},
    "--label": {"required": True, "help": "a node label, such as Party"},
    "--id": {"required": True, "help": "a node's id within its label"},
    "--layer": {"choices": (BRONZE, SILVER), "default": SILVER},
    "--lines": {
        "required": True,
        "help": "folder in which Parquet files of CSV lines land",
    },
    "--to": {"required": True, "help": "root folder to write below"},
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "the most records in one payload",
    },
    "--grants": {
        "required": True,
        "help": "Parquet table of principal, action_type and table_name",
    },
    "--users": {"required": True, "nargs": "+"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "one of: %(choices)s"},
    "--data": {"required": True, "help": "folder of Parquet extracts"},
    "--output": {
        "help": f"new folder for the whole result; without it, {MAX_DISPLAY_ROWS} rows are shown"
    },
}

_LAYER_OPTIONS = ("--lake", "--prefix", "--model")
_SOURCE_OPTIONS = ("--raw", "--source", "--types", "--multi-line", "--partitions")
_RULE_OPTIONS = ("--enforce-rules", "--rules")
COMMANDS: dict[Command, Sequence[str]] = {
    bronze: (*_LAYER_OPTIONS, *_SOURCE_OPTIONS, "--keep-going"),
    silver: (*_LAYER_OPTIONS, *_RULE_OPTIONS),
    audit: _LAYER_OPTIONS,
    graph: (*_LAYER_OPTIONS, "--graph"),
    refresh: (*_LAYER_OPTIONS, *_SOURCE_OPTIONS, *_RULE_OPTIONS),
    load: (*_LAYER_OPTIONS, *_SOURCE_OPTIONS, *_RULE_OPTIONS, "--graph"),
    trail: ("--lake", "--prefix"),
    ingest: ("--lines", "--to"),
    counts: (*_LAYER_OPTIONS, "--layer"),
    reconcile: _LAYER_OPTIONS,
    verify: (*_LAYER_OPTIONS, "--graph"),
    browse: ("--graph", "--from-label", "--type", "--to-label"),
    nodes: ("--graph", "--label"),
    expand: ("--graph", "--label", "--id"),
    export: ("--graph", "--to", "--batch-size"),
    grant: ("--lake", "--prefix", "--grants", "--users"),
    query: ("name", "--data", "--output"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="lakeloom",
        description="Load raw extracts into validated tables and a graph.",
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a data or configuration error."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeloom").setLevel(logging.INFO)
    try:
        options.command(build_session(f"lakeloom {options.command.__name__}"), options)
    except LoadError as error:
        log.error("%s", error)
        return 1
    return 0


def _open_lakehouse(spark: SparkSession, options: Namespace) -> Lakehouse:
    return Lakehouse.open(spark, options.lake, options.prefix)


def _load_silver_keys(spark: SparkSession, options: Namespace) -> ModelKeys:
    model = MODELS[options.model]
    return ModelKeys.declared(
        model, _open_lakehouse(spark, options).tables(SILVER, model.table_names)
    )


def _build_feeds(options: Namespace, default_type_mode: str) -> list[feeds.CsvFeed]:
    model = MODELS[options.model]
    type_mode = options.types or default_type_mode
    return feeds.csv_feeds(
        model,
        options.raw,
        type_mode,
        dict(options.source),
        options.multi_line,
        options.partitions,
    )


def _build_rule_set(options: Namespace) -> RuleSet | None:
    if options.rules:
        return RuleSet.published(
            MODELS[options.model],
            RuleSet.NAMES if ALL_RULES in options.rules else options.rules,
        )
    return RuleSet() if options.enforce_rules else None


def _show_results(*results: DataFrame) -> None:
    for result in results:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
