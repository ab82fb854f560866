"""Predict pass renewals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.analytics.calendar import with_recent_days_bitmap
from turnstile.analytics.sales import is_renewed, with_next_pass
from turnstile.models.classifier import Classifier
from turnstile.models.habits import ATTENDANCE_FEATURES, build_attendance_features
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize

MODEL = Classifier(
    table="pass_renewal_model",
    label="renewed",
    numbers=(*ATTENDANCE_FEATURES, "length", "is_capped", "earlier_passes"),
    category="type_id",
)


def predict_pass_renewal(
    spark: SparkSession,
    data_dir: FolderPath,
    *,
    out_dir: FolderPath | None = None,
    train_before: date = date(2024, 11, 16),
    first_day: date = date(2024, 12, 1),
    last_day: date = date(2025, 1, 31),
    retrain: bool = False,
) -> DataFrame:
    """Predict the renewal probability of each pass that ends from ``first_day`` to ``last_day``.

    The model is trained on passes that ended before ``train_before``, with features as of each
    pass's end date. It is saved in ``out_dir`` so that later runs can score without retraining.
    ``renewed`` is the label observed so far.
    """
    db = Database(spark, data_dir, out_dir)
    passes = materialize(_build_examples(db))
    if retrain or not db.has(MODEL.table):
        MODEL.train(db, passes.filter(F.col("end_date") < train_before))
    expiring = passes.filter(F.col("end_date").between(first_day, last_day))
    scored = MODEL.with_probability(db, expiring)
    return scored.select("pass_id", "member_id", "renewed", "probability")


def _build_examples(db: Database) -> DataFrame:
    passes = with_recent_days_bitmap(
        with_next_pass(db.table("passes")), db.table("visits"), "end_date"
    )
    return passes.select(
        "pass_id",
        "member_id",
        "end_date",
        "type_id",
        *build_attendance_features(F.col("recent_days")),
        F.log1p(F.greatest(F.datediff("end_date", "start_date"), F.lit(0))).alias(
            "length"
        ),
        F.isnotnull("max_uses").alias("is_capped"),
        F.log1p("earlier_passes").alias("earlier_passes"),
        is_renewed().alias("renewed"),
    )
