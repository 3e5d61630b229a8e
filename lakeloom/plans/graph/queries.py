"""Queries that build, merge, export and paginate the property graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr, json_object_keys, sort_array

from lakeloom.errors import CardinalityError
from lakeloom.frames import run_concurrently, create_local_df
from lakeloom.jobs.export import export_graph, read_export
from lakeloom.jobs.graph import run_graph, run_landed_graph
from lakeloom.model.call_center import CALL_CENTER, HANDLED
from lakeloom.model.insurance import CLAIM, CORE, INSURANCE, POLICY
from lakeloom.model.specs import LOAD_DATE, GraphModel
from lakeloom.operators import browse, edges, landed_nodes, neighbourhood, nodes
from lakeloom.plans import FIRST_LOAD_UNTIL
from lakeloom.session import materialize, scratch_folder
from lakeloom.sources.datasets import UpsertDataset
from lakeloom.sources.extracts import ExtractReader
from lakeloom.sources.graph_store import GraphStore


def graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the node table: label, id and the latest row's columns as JSON properties."""
    store = GraphStore.scratch(spark)
    store.upsert_nodes(
        nodes.build_graph_nodes(
            INSURANCE, ExtractReader(spark, data_dir).parsed_tables(INSURANCE)
        )
    )
    return store.nodes()


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the edge table for all twelve relationships, skipping cardinality validation."""
    store = GraphStore.scratch(spark)
    store.merge_edges(
        edges.build_graph_edges(ExtractReader(spark, data_dir).keys(INSURANCE))
    )
    return store.edges()


def policy_node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert policy rows to node records with a string id, ISO dates and timestamps, and floating-point amounts."""
    return nodes.select_node_properties(
        ExtractReader(spark, data_dir).table(POLICY), POLICY.key
    )


def normalized_node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per call-centre node property, with raw header names normalised."""
    node_records = landed_nodes.get_node_records(
        ExtractReader(spark, data_dir).records, CALL_CENTER
    )
    exploded_properties = explode_outer("properties").alias("property", "value")
    return landed_nodes.build_property_map_nodes(node_records).select(
        "label", "id", exploded_properties
    )


def call_center_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the edge for each call-centre record, handling differently named join keys and both edge directions."""
    return edges.label_edges(
        CALL_CENTER,
        edges.get_edge_rows(ExtractReader(spark, data_dir).keys(CALL_CENTER)),
    )


def node_upsert(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Upsert claim nodes in two batches and report whether the second inserted, replaced or kept each node."""
    schema = (
        f"id string, {CLAIM.schema}, {LOAD_DATE} date, action string, delivery_no int"
    )
    store = UpsertDataset(
        spark, scratch_folder(spark, "claim-nodes"), schema, key=["id"]
    )
    for batch_number, batch in enumerate(
        ExtractReader(spark, data_dir).split(first_load_until), start=1
    ):
        batch_df = batch.latest(CLAIM).selectExpr(
            f"string({CLAIM.key}) AS id", "*", f"{batch_number} AS delivery_no"
        )
        store.write(nodes.with_upsert_actions(store.read(), batch_df, ["id"]))
    return (
        store.read()
        .withColumn("action", expr("IF(delivery_no = 1, 'kept', action)"))
        .drop("delivery_no")
    )


def node_property_changes(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Return the properties a second batch would update or remove. The graph itself stores no change history."""
    batches = ExtractReader(spark, data_dir).split(first_load_until)
    before_df, after_df = (
        nodes.build_graph_nodes(INSURANCE, batch.parsed_tables(INSURANCE))
        for batch in batches
    )
    return nodes.diff_properties(before_df, after_df)


def edge_merge(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Merge edges in two runs and mark each as `confirmed` or `added` by the second, or `stale` if absent from it."""
    first_run_df, second_run_df = (
        edges.build_graph_edges(reader.keys(CORE).of_latest_rows())
        for reader in (
            ExtractReader(spark, data_dir, until=first_load_until),
            ExtractReader(spark, data_dir),
        )
    )
    store = GraphStore.scratch(spark)
    existing_df, incoming_df = run_concurrently(
        spark,
        lambda: store.merge_edges(first_run_df),
        lambda: materialize(second_run_df, "edges"),
    )
    added_df = store.merge_edges(incoming_df)
    return edges.classify_merge_states(existing_df, incoming_df, added_df).select(
        "rel_type", "src_id", "dst_id", "state"
    )


def edge_endpoint_match(
    spark: SparkSession, data_dir: str, first_load_until: date = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Submit all candidate edges to a graph with only the initial load's nodes and report which endpoints matched."""
    store = GraphStore.scratch(spark)
    store.upsert_nodes(
        nodes.build_graph_nodes(
            CORE, ExtractReader(spark, data_dir, until=first_load_until).tables(CORE)
        )
    )
    candidates_df = edges.label_edges(
        CORE, edges.get_candidate_edge_keys(ExtractReader(spark, data_dir).keys(CORE))
    )
    return store.submit_edges(candidates_df).select(
        "rel_type", "src_id", "dst_id", "status"
    )


def graph_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the graph stage and return counts per label and relationship.

    If cardinality validation fails, every row has status `blocked`.
    """
    count_columns = ("submitted", "stored", "skipped")
    try:
        result = run_graph(
            INSURANCE,
            ExtractReader(spark, data_dir).parsed_tables(INSURANCE),
            GraphStore.scratch(spark),
        )
    except CardinalityError:
        element_types = [("node", entity.label) for entity in INSURANCE.entities]
        element_types += [
            ("edge", relationship.rel_type) for relationship in INSURANCE.relationships
        ]
        blocked_df = create_local_df(spark, element_types, "kind string, name string")
        return blocked_df.selectExpr(
            "*", "'blocked' AS status", *(f"0L AS {column}" for column in count_columns)
        )
    node_counts_df = result.nodes.selectExpr(
        "'node' AS kind", "label AS name", "'loaded' AS status", *count_columns
    )
    return node_counts_df.union(
        result.edges.selectExpr("'edge'", "rel_type", "'loaded'", *count_columns)
    )


def call_center_graph_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy call-centre extracts into a graph and return the submitted and stored counts."""
    result = run_landed_graph(
        CALL_CENTER, ExtractReader(spark, data_dir).lines, GraphStore.scratch(spark)
    )
    node_counts_df = result.nodes.selectExpr(
        "'node' AS kind", "label AS name", "submitted", "stored"
    )
    edge_counts_df = result.edges.selectExpr(
        "'edge'", "src_label || ':' || rel_type", "matched_children", "stored"
    )
    return node_counts_df.union(edge_counts_df)


def graph_export_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the core graph as graph database payloads and read them back to show which contains each record."""
    keys = ExtractReader(spark, data_dir).keys(CORE)
    store = GraphStore.scratch(spark)
    run_concurrently(
        spark,
        lambda: store.upsert_nodes(nodes.build_graph_nodes(CORE, keys.tables)),
        lambda: store.merge_edges(edges.build_graph_edges(keys)),
    )
    export_dir = scratch_folder(spark, "export")
    export_graph(store, export_dir)
    return read_export(spark, export_dir)


def browse_nodes(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Return a deterministic first page of nodes across all labels, with their property names."""
    page_df = browse.get_first_nodes(
        ExtractReader(spark, data_dir).keys(CORE), page_size
    )
    return page_df.select(
        "label",
        "id",
        LOAD_DATE,
        sort_array(json_object_keys("properties")).alias("property_names"),
    )


def browse_paths(spark: SparkSession, data_dir: str, page_size: int = 100) -> DataFrame:
    """Return a deterministic first page of one-hop paths of any type, with each endpoint's latest load date."""
    keys = ExtractReader(spark, data_dir).keys(CORE)
    page_df = browse.get_first_edges(edges.build_graph_edges(keys), page_size)
    paths_df = browse.build_paths(
        page_df, browse.find_nodes(keys, browse.get_endpoints(page_df)), LOAD_DATE
    )
    return paths_df.select(
        "src_label",
        "src_id",
        "rel_type",
        "dst_label",
        "dst_id",
        "src_load_dt",
        "dst_load_dt",
    )


def match_typed_edge(
    spark: SparkSession, data_dir: str, page_size: int = 50
) -> DataFrame:
    """Return the first page of `(Agent)-[:HANDLED]->(Call)` matches, with one property from each node."""
    reader = ExtractReader(spark, data_dir)
    pattern = GraphModel.of(HANDLED)
    page_df = browse.get_first_edges(
        edges.build_graph_edges(reader.keys(pattern)), page_size
    )
    node_records = browse.filter_page_nodes(
        landed_nodes.get_node_records(reader.records, pattern), page_df
    )
    return browse.build_paths(
        page_df, landed_nodes.build_property_map_nodes(node_records), "properties"
    ).selectExpr(
        "src_id AS agent_id",
        "src_properties['agent_name'] AS agent_name",
        "rel_type",
        "dst_id AS call_id",
        "dst_properties['area_code'] AS area_code",
    )


def browse_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths within two hops of each label's highest-degree node in the stored call-centre graph."""
    store = GraphStore.scratch(spark)
    run_landed_graph(CALL_CENTER, ExtractReader(spark, data_dir).lines, store)
    two_hop_edges_df = neighbourhood.find_two_hop_edges(
        store.edges(), neighbourhood.find_highest_degree_nodes(store.edges())
    )
    return neighbourhood.with_endpoints(two_hop_edges_df, store.nodes(), LOAD_DATE)
