"""Entity resolution for members and sign-ups that may be the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import identity_keys
from turnstile.operators.components import connected_components
from turnstile.operators.joins import lookup
from turnstile.relations import members_with_people
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import sign_up_requests
from turnstile.sources.scratch import materialize


def signup_identity_clusters(spark: SparkSession, data_dir: FolderPath) -> DataFrame:
    """Cluster members and sign-up requests that are transitively linked by national id or email.

    Returns each record in a cluster of two or more, with the cluster's first record (members
    sort before requests) and its size. Blank values never match.

    Identifiers are the graph's nodes, and each record is an edge between its two identifiers. A
    placeholder shared by many records therefore adds one edge per record rather than per pair.
    """
    db = Database(spark, data_dir)
    members = _to_identity_edges(members_with_people(db, "left"), "member", "member_id")
    requests = _to_identity_edges(
        sign_up_requests(db.table("desk_requests")), "request", "request_id"
    )
    records = materialize(members.union(requests))
    labels = connected_components(records.select("a", "b")).withColumnRenamed(
        "node", "a"
    )
    labelled = materialize(
        lookup(records, labels, "a").select("origin", "record_id", "label")
    )
    clusters = labelled.groupBy("label").agg(
        F.min(F.struct("origin", "record_id")).alias("first"),
        F.count("*").alias("cluster_size"),
    )
    return lookup(
        labelled, clusters.filter(F.col("cluster_size") > 1), "label", "inner"
    ).select(
        "origin",
        "record_id",
        F.col("first.origin").alias("cluster_origin"),
        F.col("first.record_id").alias("cluster_id"),
        "cluster_size",
    )


def _to_identity_edges(df: DataFrame, origin: str, id_column: str) -> DataFrame:
    """Convert each row to an edge between its identifiers, or a self-loop if it has only one."""
    blanks_to_null = {
        name: F.nullif(F.rtrim(name), F.lit("")) for name in ("national_id", "email")
    }
    keyed = df.withColumns(blanks_to_null).withColumns(identity_keys())
    edges = keyed.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("record_id"),
        F.coalesce("id_key", "email_key").alias("a"),
        F.coalesce("email_key", "id_key").alias("b"),
    )
    return edges.filter(F.isnotnull("a"))
