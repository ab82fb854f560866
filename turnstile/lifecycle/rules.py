"""Pass state transitions, implemented as transforms of the passes table.

Columns outside the pass schema, such as the ``old`` image, are passed through.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.logic import get_struct_fields, is_true
from turnstile.functions.passes import is_expired, is_exhausted
from turnstile.operators.rows import update_from, update_where
from turnstile.schema import PASSES

DEACTIVATION_VALUES = {"is_active": False}


def deactivate_expired(passes: DataFrame, today: date) -> DataFrame:
    """Deactivate passes whose end date is before ``today``."""
    return update_where(passes, is_expired(today), DEACTIVATION_VALUES)


def deactivate_superseded(passes: DataFrame, new_passes: DataFrame) -> DataFrame:
    """Deactivate the existing passes of members who appear in ``new_passes``."""
    return update_from(
        passes,
        new_passes.select("member_id").distinct(),
        "member_id",
        DEACTIVATION_VALUES,
    )


def consume_uses(passes: DataFrame, visits: DataFrame) -> DataFrame:
    """Charge visits to their passes, deactivating any that reach their limit. Adds ``new_visits``.

    Uses are not counted for unlimited passes.
    """
    visit_counts = visits.groupBy("pass_id").agg(F.count("*").alias("new_visits"))
    with_counts = passes.join(visit_counts, "pass_id", "left").fillna({"new_visits": 0})
    uses = F.col("uses") + F.col("new_visits")
    return update_where(
        with_counts,
        F.isnotnull("max_uses") & (F.col("new_visits") > 0),
        {
            "uses": uses.cast("int"),
            "is_active": F.col("is_active") & (uses < F.col("max_uses")),
        },
    )


def recompute_state(
    passes: DataFrame, changed_col: str, today: Column | date
) -> DataFrame:
    """Recompute ``is_active`` from uses and end date alone where ``changed_col`` is true.

    This can undo a deliberate deactivation, so it must not run after ``deactivate_superseded``.
    """
    return update_where(
        passes, F.col(changed_col), {"is_active": ~(is_exhausted() | is_expired(today))}
    )


def upsert_pass_rows(passes: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``passes`` by ``pass_id``.

    Adds a ``written`` flag. Extra columns from either side are kept, null where it has no row.
    """
    value_columns = PASSES.columns[1:]
    incoming = updates.withColumn("incoming", F.struct(*value_columns)).drop(
        *value_columns
    )
    joined = passes.join(incoming.withColumn("written", F.lit(True)), "pass_id", "full")
    merged = update_where(
        joined, F.col("written"), get_struct_fields("incoming", value_columns)
    )
    return merged.withColumn("written", is_true("written")).drop("incoming")
