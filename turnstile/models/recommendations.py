"""Recommend new class types to members using item-based collaborative filtering."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import timestamp_literal
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import assign_ids
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize

# Pseudo-count that smooths co-booking rates toward overall popularity.
_SMOOTHING = 5


def recommend_classes(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    train_before: datetime = datetime(2024, 12, 1),
    top: int = 5,
) -> DataFrame:
    """Return the ``top`` active class types that each member had not booked by ``train_before``.

    A candidate's ``score`` is the probability of booking it given a booking of one of the member's
    types, averaged over those types. Each distinct set of booked types (``taste``) is scored once,
    and only against candidates that can reach the top: co-booked types and the most popular ones.
    """
    db = Database(spark, data_dir)
    class_types = db.table("class_types")
    sessions = db.table("class_sessions").join(
        class_types, "class_type_id", "left_semi"
    )
    members = materialize(
        db.table("enrollments")
        .filter(F.col("created_at") < timestamp_literal(train_before))
        .join(sessions, "session_id")
        .groupBy("member_id")
        .agg(F.sort_array(F.collect_set("class_type_id")).alias("taste"))
    )
    scores = _score_candidates(
        members, class_types.filter("is_active").select("class_type_id"), top
    )
    rank_window = Window.partitionBy("taste").orderBy(F.desc("score"), "class_type_id")
    top_scores = scores.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top
    )
    recommendations = lookup(members, top_scores, "taste", "inner")
    return recommendations.select("member_id", "place", "class_type_id", "score")


def _score_candidates(
    members: DataFrame, active_types: DataFrame, top: int
) -> DataFrame:
    """Score the unbooked types that can rank in the ``top`` for each booking profile (``taste``).

    The co-booking rate is (members with both types + popularity prior) / (members with the booked
    type + smoothing). Each booked type therefore contributes a ``weight``, and a candidate that
    co-occurs with none of them is scored by popularity alone.
    """
    profiles = members.groupBy("taste").count().withColumn("tried", F.explode("taste"))
    member_counts = profiles.groupBy("tried").agg(F.sum("count").alias("audience"))
    weight = 1 / (F.col("audience") + _SMOOTHING) / F.size("taste")
    profiles = lookup(profiles, member_counts, "tried").withColumn("weight", weight)

    popularity = F.zeroifnull("audience")
    priors = active_types.join(
        member_counts.toDF("class_type_id", "audience"), "class_type_id", "left"
    )
    priors = priors.select(
        "class_type_id",
        (-popularity).alias("rarity"),
        (_SMOOTHING * popularity / max(members.count(), 1)).alias("prior"),
    )
    priors = assign_ids(priors, "rank", ["rarity", "class_type_id"])
    cooccurrences = (
        profiles.withColumn("class_type_id", F.explode("taste"))
        .groupBy("tried", "class_type_id")
        .agg(F.sum("count").alias("both"))
    )
    related = lookup(profiles, cooccurrences, "tried", "inner").select(
        "taste", "class_type_id", (F.col("both") * F.col("weight")).alias("affinity")
    )
    total_weights = profiles.groupBy("taste").agg(F.sum("weight").alias("weight"))
    ranks = total_weights.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.size("taste") + top))
    )
    popular = lookup(ranks, priors, "rank", "inner").select(
        "taste", "class_type_id", F.lit(0.0)
    )

    candidates = related.union(popular).filter(
        ~F.array_contains("taste", F.col("class_type_id"))
    )
    affinities = candidates.groupBy("taste", "class_type_id").agg(
        F.sum("affinity").alias("affinity")
    )
    scored = lookup(affinities, priors, "class_type_id", "inner").join(
        total_weights, "taste"
    )
    score = F.round(F.col("affinity") + F.col("prior") * F.col("weight"), 9)
    return scored.select("taste", "class_type_id", score.alias("score"))
