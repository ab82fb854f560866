"""Connected components (circles) of members who repeatedly book the same class sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.text import is_active_booking
from turnstile.operators.components import connected_components
from turnstile.operators.joins import flag_matches, lookup
from turnstile.operators.overlaps import overlap_counts
from turnstile.operators.rows import union_all
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize


def classmate_circles(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    min_shared: int = 6,
    crowd_size: int = 1000,
) -> DataFrame:
    """Link members who share at least ``min_shared`` sessions and find the connected components.

    Returns each linked member's degree (``classmates``), plus their component's lowest member id
    and size. ``crowd_size`` affects only the execution strategy, not the result: sessions above it
    are never expanded into member pairs, however many there are. Members who booked the same set
    of these large sessions form a *cohort*, and edges that qualify through large sessions alone
    are counted per cohort.
    """
    active_bookings = (
        Database(spark, data_dir).table("enrollments").filter(is_active_booking())
    )
    member_sessions = active_bookings.select("member_id", "session_id").distinct()
    bookings = materialize(member_sessions.toDF("owner", "item"))
    large_sessions = (
        bookings.groupBy("item").count().filter(F.col("count") > crowd_size)
    )
    if not large_sessions.isEmpty():
        edges = _build_edges_with_cohorts(
            flag_matches(bookings, large_sessions, "item", "crowded"), min_shared
        )
    else:
        pairs = overlap_counts(
            bookings.withColumn("needed", F.lit(min_shared)), min_shared
        )
        edges = _to_bidirectional_edges(pairs.filter(F.col("shared") >= min_shared))
    edges = materialize(edges)

    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("classmates").alias("classmates")
    )
    members = materialize(
        degrees.join(connected_components(edges.select("a", "b")), "node")
    )
    components = members.groupBy("label").agg(
        F.min("node").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return lookup(members, components, "label").select(
        F.col("node").alias("member_id"), "classmates", "circle_id", "circle_size"
    )


def _to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Emit two directed edges per pair. ``classmates`` is what an edge adds to ``a``'s degree."""
    reverse_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return pairs.select(
        F.inline(F.array(F.struct("a", "b"), reverse_edge)),
        F.lit(1).alias("classmates"),
    )


def _build_edges_with_cohorts(bookings: DataFrame, min_shared: int) -> DataFrame:
    """Build member and cohort edges. Each cohort is keyed by its lowest member id, ``leader``."""
    bookings = materialize(bookings)
    large_sessions = F.sort_array(
        F.collect_list(F.when(F.col("crowded"), F.col("item")))
    )
    attended = materialize(
        bookings.groupBy("owner").agg(large_sessions.alias("sessions"))
    )
    cohorts = materialize(
        attended.groupBy("sessions").agg(
            F.min("owner").alias("leader"), F.count("*").alias("size")
        )
    )

    min_overlap = F.greatest(min_shared - F.size("sessions"), F.lit(1)).alias("needed")
    small_session_bookings = lookup(
        bookings.filter("NOT crowded"), attended.select("owner", min_overlap), "owner"
    )
    pairs = overlap_counts(small_session_bookings.drop("crowded"), min_shared)
    for side in ("a", "b"):
        pairs = lookup(pairs, attended.toDF(side, f"sessions_{side}"), side)
    shared_large = F.size(F.array_intersect("sessions_a", "sessions_b"))
    member_pairs = pairs.filter(
        (shared_large < min_shared) & (shared_large + F.col("shared") >= min_shared)
    )
    eligible_cohorts = cohorts.filter(F.size("sessions") >= min_shared)
    return union_all(
        [
            _to_bidirectional_edges(member_pairs),
            _build_cohort_edges(attended, eligible_cohorts, min_shared),
        ]
    )


def _build_cohort_edges(
    attended: DataFrame, cohorts: DataFrame, min_shared: int
) -> DataFrame:
    """Connect members who share at least ``min_shared`` large sessions via their cohort leaders."""
    cohort_sessions = cohorts.select(
        F.col("leader").alias("owner"),
        F.explode("sessions").alias("item"),
        F.lit(min_shared).alias("needed"),
    )
    leader_edges = _to_bidirectional_edges(
        overlap_counts(cohort_sessions, min_shared).filter(
            F.col("shared") >= min_shared
        )
    )
    leader_edges = materialize(leader_edges.withColumn("classmates", F.lit(0)))
    neighbours = lookup(
        leader_edges, cohorts.select(F.col("leader").alias("b"), "size"), "b"
    )
    neighbour_totals = neighbours.groupBy(F.col("a").alias("leader")).agg(
        F.sum("size").alias("others")
    )
    member_edges = lookup(
        attended, cohorts.join(neighbour_totals, "leader", "left"), "sessions", "inner"
    ).select(
        F.col("owner").alias("a"),
        F.col("leader").alias("b"),
        (F.col("size") - 1 + F.zeroifnull("others")).alias("classmates"),
    )
    return union_all([leader_edges, member_edges.filter(F.col("classmates") > 0)])
