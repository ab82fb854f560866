"""Segment members by the time of week they visit."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date
from turnstile.functions.logic import first_match
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace

SEGMENTS = "member_segments"
SHARE_COLUMNS = ("morning_share", "midday_share", "evening_share", "weekend_share")

_CONVERGENCE_TOLERANCE = 0.002

Centroids = dict[int, list[float]]

_log = logging.getLogger(__name__)


def segment_members(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    min_visits: int = 10,
    max_steps: int = 20,
) -> DataFrame:
    """Cluster members with at least ``min_visits`` visits into four segments using k-means.

    The features are each member's shares of visits on weekday mornings (before 11:00), middays
    (before 16:00) and evenings, and at weekends. Each segment's size and mean shares are written
    to a table. Logs a warning if the centroids do not converge within ``max_steps`` iterations.
    """
    db = Database(spark, data_dir, out_dir)
    hour = F.hour("entered_at")
    time_bucket = first_match(
        weekend_share=F.weekday(as_date("entered_at")) >= 5,
        morning_share=hour < 11,
        midday_share=hour < 16,
        otherwise="evening_share",
    )
    shares = (
        (F.count_if(F.col("part") == name) / F.count("*")).alias(name)
        for name in SHARE_COLUMNS
    )
    members = materialize(
        db.table("visits")
        .withColumn("part", time_bucket)
        .groupBy("member_id")
        .agg(F.count("*").alias("visit_count"), *shares)
        .filter(F.col("visit_count") >= min_visits)
    )
    centroids = _fit_centroids(members, max_steps)
    db.publish(Replace(SEGMENTS, _summarise_segments(members, centroids)))
    return members.withColumn("segment", _nearest_centroid(centroids))


def _fit_centroids(members: DataFrame, max_steps: int) -> Centroids:
    """Run Lloyd's algorithm, starting from four one-hot centroids.

    This initialisation needs no seed, keeps segment ids stable across runs, and can only improve on
    grouping members by their largest share.
    """
    segments = range(len(SHARE_COLUMNS))
    centroids = {
        segment: [float(dim == segment) for dim in segments] for segment in segments
    }
    for _ in range(max_steps):
        summary = _summarise_segments(members, centroids).collect()
        means = {
            row.segment: [row[share] for share in SHARE_COLUMNS] for row in summary
        }
        shifts = [
            abs(new - old)
            for key in means
            for new, old in zip(means[key], centroids[key])
        ]
        centroids |= means
        if max(shifts, default=0) < _CONVERGENCE_TOLERANCE:
            return centroids
    _log.warning("the segments had not settled after %d steps", max_steps)
    return centroids


def _summarise_segments(members: DataFrame, centroids: Centroids) -> DataFrame:
    means = (F.avg(share).alias(share) for share in SHARE_COLUMNS)
    by_segment = members.groupBy(_nearest_centroid(centroids).alias("segment"))
    return by_segment.agg(F.count("*").alias("member_count"), *means)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = F.array(
        *(
            sum(
                (F.col(share) - mean) ** 2
                for share, mean in zip(SHARE_COLUMNS, centroid)
            )
            for centroid in centroids.values()
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
