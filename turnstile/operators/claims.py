"""First-come, first-served conflict resolution across multiple unique keys.

A claimant, such as a sign-up, requests a set of keys, such as a national id and an email, and is
granted all of them or none. A rejected claimant blocks no others, so each outcome can depend on a
chain of earlier ones, and deduplicating to the first row per key would be incorrect.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.logic import is_true
from turnstile.operators.joins import lookup
from turnstile.operators.rows import union_all
from turnstile.operators.tangles import fold_components, assign_components_and_rounds
from turnstile.sources.scratch import materialize

_CLAIM_COLUMNS = ["claimant", "holder", "key"]


def grant_claims(claims: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
    """Process claimants in ascending order and return the winning claim for each granted key.

    ``claims`` has distinct rows of ``claimant`` and ``key``, and an optional ``holder`` for whom
    the key is requested, by default the claimant. A claimant is rejected if an earlier one was
    granted any of its keys for another holder. Claimants in ``excluded`` are always rejected.

    Claimants that are first on all their keys are resolved by aggregation alone, which also clears
    most hot keys. The remaining dependency chains are resolved in one pass if each connected
    component (``tangle``) fits in a task. Otherwise every iteration repeats the aggregation and
    processes the next round (``turn``) of each component.
    """
    pending = claims.select("claimant", _holder(claims).alias("holder"), "key")
    if excluded is not None:
        pending = materialize(
            lookup(pending, excluded.distinct(), "claimant", "left_anti")
        )
    granted = [materialize(_first_on_all_keys(pending))]
    pending, num_rounds = assign_components_and_rounds(
        _pending_claims(pending, granted[0]), "claimant", F.array("key")
    )
    if num_rounds == 1:
        granted.append(_serve_in_order(pending))
    while num_rounds > 1 and not pending.isEmpty():
        next_rounds = pending.groupBy("tangle").agg(F.min("turn").alias("turn"))
        # Resolve each upcoming round's first claimant by aggregation; only it can be very large.
        granted.append(materialize(_first_on_all_keys(pending.select(*_CLAIM_COLUMNS))))
        pending = materialize(_pending_claims(pending, granted[-1]))
        granted.append(
            _serve_in_order(
                lookup(pending, next_rounds, ["tangle", "turn"], "left_semi")
            )
        )
        pending = materialize(_pending_claims(pending, granted[-1]))
    return union_all(granted)


def flag_lost_claims(claims: DataFrame, granted: DataFrame) -> DataFrame:
    """Add ``outranked``: whether an earlier claimant was granted the key for another holder."""
    winners = granted.select("key", F.struct("claimant", "holder").alias("winner"))
    has_earlier_winner = F.col("winner.claimant") < F.col("claimant")
    is_outranked = is_true(
        has_earlier_winner & (F.col("winner.holder") != _holder(claims))
    )
    return (
        lookup(claims, winners, "key")
        .withColumn("outranked", is_outranked)
        .drop("winner")
    )


def _holder(claims: DataFrame) -> Column:
    return F.col("holder" if "holder" in claims.columns else "claimant")


def _first_on_all_keys(claims: DataFrame) -> DataFrame:
    first_claimants = claims.groupBy("key").agg(F.min("claimant").alias("first"))
    later_claims = lookup(claims, first_claimants, "key").filter(
        F.col("first") < F.col("claimant")
    )
    return lookup(
        claims, later_claims.select("claimant").distinct(), "claimant", "left_anti"
    )


def _pending_claims(claims: DataFrame, granted: DataFrame) -> DataFrame:
    """Return claims on unassigned keys, excluding claimants that conflict with a granted claim."""
    with_owners = lookup(
        claims, granted.select("key", F.col("holder").alias("owner")), "key"
    )
    rejected = (
        with_owners.filter(F.col("owner") != F.col("holder"))
        .select("claimant")
        .distinct()
    )
    unassigned = with_owners.filter(F.isnull("owner")).select(*claims.columns)
    return lookup(unassigned, rejected, "claimant", "left_anti")


def _serve_in_order(claims: DataFrame) -> DataFrame:
    schema = claims.select(*_CLAIM_COLUMNS).schema
    return materialize(
        fold_components(claims, ["claimant"], _grant_component_claims, schema)
    )


def _grant_component_claims(claims: Iterator[tuple]) -> Iterator[tuple]:
    owners = {}
    for claimant, group in groupby(claims, attrgetter("claimant")):
        requested = {
            claim.key: claim.holder
            for claim in group
            if owners.get(claim.key) != claim.holder
        }
        if owners.keys().isdisjoint(requested):
            owners |= requested
            yield from ((claimant, holder, key) for key, holder in requested.items())
