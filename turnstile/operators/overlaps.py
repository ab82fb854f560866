"""Set overlap join using prefix filtering.

Based on Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning"
(ICDE 2006). Two sets that share k items still share one after each drops its k - 1 most frequent
items. Those items would match nearly everything, so they are only used to verify candidate pairs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.operators.joins import expanding_join, flag_matches, lookup
from turnstile.sources.scratch import materialize

# Approximate number of owners per salt bucket. Salting spreads an item's owners across tasks.
_SALT_BUCKET_SIZE = 256


def overlap_counts(sets: DataFrame, most_needed: int) -> DataFrame:
    """Return owner pairs ``a`` < ``b`` with their exact number of ``shared`` items.

    ``sets`` has distinct (``owner``, ``item``) rows and each owner's minimum overlap, ``needed``,
    from 1 to ``most_needed``. The result includes every pair that meets both owners' thresholds,
    along with some that do not.
    """
    item_counts = (
        sets.groupBy("item").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    )
    items = materialize(lookup(sets, item_counts, "item", "inner"))
    cutoffs = materialize(_prefix_cutoffs(items, most_needed))
    prefixes = lookup(items, cutoffs, "owner", "inner").filter(
        F.struct("size", "item") <= F.col("cut")
    )
    pairs = _count_prefix_overlaps(prefixes)

    # Items up to the lower cutoff are already counted. Only that owner's suffix is left to check.
    for side in ("a", "b"):
        side_cutoffs = cutoffs.select("owner", F.struct("cut", "owner", "tail")).toDF(
            side, f"of_{side}"
        )
        pairs = lookup(pairs, side_cutoffs, side, "inner")
    probes = pairs.select(
        "a",
        "b",
        "shared",
        F.greatest("of_a", "of_b")["owner"].alias("owner"),
        F.explode_outer(F.least("of_a", "of_b")["tail"]).alias("item"),
    )
    flagged = flag_matches(probes, items, ["owner", "item"], "found")
    return flagged.groupBy("a", "b").agg(
        (F.max("shared") + F.count_if("found")).alias("shared")
    )


def _prefix_cutoffs(items: DataFrame, most_needed: int) -> DataFrame:
    """Return the last prefix item (``cut``) and suffix (``tail``) per owner with enough items."""
    frequency_window = Window.partitionBy("owner").orderBy(
        F.desc("size"), F.desc("item")
    )
    rank = F.col("place")
    min_overlap = F.col("needed")
    top_items = items.withColumn("place", F.row_number().over(frequency_window)).filter(
        rank <= most_needed
    )
    cutoffs = top_items.groupBy("owner").agg(
        F.max(F.when(rank == min_overlap, F.struct("size", "item"))).alias("cut"),
        F.collect_list(F.when(rank < min_overlap, F.col("item"))).alias("tail"),
    )
    return cutoffs.filter(F.isnotnull("cut"))


def _count_prefix_overlaps(prefixes: DataFrame) -> DataFrame:
    num_salts = F.ceil(F.col("size") / _SALT_BUCKET_SIZE)
    salt = F.pmod(F.hash("owner"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = prefixes.select("item", F.col("owner").alias("a"), salt.alias("lane"))
    right = prefixes.select("item", F.col("owner").alias("b"), all_salts.alias("lane"))
    pairs = expanding_join(left, right, ["item", "lane"]).filter(
        F.col("a") < F.col("b")
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))
