"""Graph analytics queries: degrees, paths, connected components, PageRank, distances and communities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnotnull

from lakeloom.functions.text import parse_yes_no
from lakeloom.model.insurance import (
    AGENT,
    AGENT_EVENT,
    CALL,
    CLAIM,
    CORE,
    CUSTOMER_SIDE,
    GENERATES_CLAIM,
    HAS_PAYMENT,
    OWNS,
    PARTY,
    PAYMENT,
    VIRTUAL_ASSISTANT_SK,
)
from lakeloom.model.specs import GraphModel
from lakeloom.operators import centrality, customers, traversal
from lakeloom.operators.communities import find_communities
from lakeloom.operators.components import connected_components
from lakeloom.operators.joins import distinct_keys, lookup
from lakeloom.operators.topology import Topology
from lakeloom.sources.extracts import ExtractReader


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's out-degree and in-degree to identify hubs and isolated nodes."""
    return centrality.degrees(ExtractReader(spark, data_dir).keys(CORE))


def party_payment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer -> policy -> claim -> payment path, with the payment amount and date."""
    reader = ExtractReader(spark, data_dir)
    relationships = (OWNS, GENERATES_CLAIM, HAS_PAYMENT)
    paths_df = traversal.traverse_path(
        reader.keys(GraphModel.of(*relationships)), relationships
    )
    return lookup(
        paths_df, reader.latest(PAYMENT, "payment_amt", "payment_dt"), PAYMENT.key
    )


def party_subgraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all descendants of each customer, for data export or erasure requests."""
    descendants_df = traversal.find_descendants(
        ExtractReader(spark, data_dir).keys(CUSTOMER_SIDE), PARTY
    )
    return descendants_df.withColumnRenamed("root_id", "party_id")


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's connected component in the customer subgraph, with its size and customer count.

    Each component is identified by its smallest `label:id`.
    """
    graph = Topology(ExtractReader(spark, data_dir).keys(CUSTOMER_SIDE))
    members_df = graph.labelled(
        connected_components(graph.vertices, graph.edges)
    ).withColumnRenamed("component", "island")
    components_df = members_df.groupBy("island").agg(
        F.min(concat_ws(":", "label", "id")).alias("component"),
        count("*").alias("component_size"),
        count_if(col("label") == PARTY.label).alias("party_count"),
    )
    return lookup(members_df, components_df, "island").drop("island")


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's PageRank over ten iterations to identify the most central nodes."""
    graph = Topology(ExtractReader(spark, data_dir).keys(CORE))
    return graph.labelled(centrality.pagerank(graph.vertices, graph.edges))


def fraud_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest fraud-flagged claim and its hop distance for each node in the customer subgraph."""
    reader = ExtractReader(spark, data_dir)
    graph = Topology(reader.keys(CUSTOMER_SIDE))
    vertex_expr = graph.vertex_sql(CUSTOMER_SIDE.entities.index(CLAIM), CLAIM.key)
    fraud_claims_df = reader.table(CLAIM).filter(
        parse_yes_no("fraud_ind") & isnotnull(CLAIM.key)
    )
    nearest_df = traversal.find_nearest_sources(
        fraud_claims_df.selectExpr(
            f"{vertex_expr} AS vertex", f"{CLAIM.key} AS source"
        ),
        graph.edges,
    )
    return graph.labelled(nearest_df).withColumnRenamed("source", "nearest_claim_sk")


def party_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve party keys to customer identities using shared business keys, email addresses and phone numbers."""
    return customers.cluster_identities(ExtractReader(spark, data_dir).table(PARTY))


def agent_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of human agents who handle the same calls, ignoring their assigned teams."""
    events_df, agents_df, calls_df = ExtractReader(spark, data_dir).each(
        AGENT_EVENT, AGENT, CALL
    )
    human_agents_df = distinct_keys(agents_df, AGENT.key, "node").filter(
        col("node") != VIRTUAL_ASSISTANT_SK
    )
    call_agents_df = events_df.selectExpr(
        "route_call_sk AS meeting", "agent_sk AS node"
    )
    matched_df = lookup(
        call_agents_df,
        distinct_keys(calls_df, CALL.key, "meeting"),
        "meeting",
        "left_semi",
    )
    participants_df = lookup(
        matched_df, human_agents_df, "node", "left_semi"
    ).distinct()
    return find_communities(human_agents_df, participants_df).withColumnRenamed(
        "node", AGENT.key
    )
