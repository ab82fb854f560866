"""Register new members from sign-up requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.logic import is_accepted, any_null, first_match
from turnstile.functions.text import identity_keys
from turnstile.operators.claims import grant_claims
from turnstile.operators.joins import lookup
from turnstile.operators.ordering import assign_ids
from turnstile.operators.rows import apply_defaults
from turnstile.relations import flag_existing_identities
from turnstile.schema import MEMBERS, PEOPLE
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.feeds import sign_up_requests
from turnstile.sources.ledger import HANDLED_CALLS
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Append

OUTCOMES_TABLE = "sign_up_outcomes"

_SIGN_UP_FIELDS = (*PEOPLE.fields[1:], MEMBERS.field("email"))


def register_members(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Process pending sign-ups in request order and return all outcomes.

    A sign-up is rejected if a field is missing, or if its national id or email belongs to an
    existing member or an earlier accepted sign-up. An accepted sign-up creates an active member,
    plus a person record unless one with that national id already exists.
    """
    db = Database(spark, data_dir, out_dir)
    requests = HANDLED_CALLS.pending(db, sign_up_requests(db.table("desk_requests")))
    validated = _resolve_key_conflicts(
        materialize(flag_existing_identities(normalize_sign_ups(requests), db))
    )
    sign_ups = with_new_ids(
        db, validated, "request_id", last_member_id=db.highest_id(MEMBERS)
    )
    db.publish(
        Append("people", build_new_people(sign_ups)),
        Append("members", build_new_members(sign_ups)),
        Append(
            OUTCOMES_TABLE,
            sign_ups.select("request_id", "status", "member_id", "person_id"),
        ),
        HANDLED_CALLS.record(sign_ups),
    )
    return db.table(OUTCOMES_TABLE)


def normalize_sign_ups(requests: DataFrame) -> DataFrame:
    """Truncate fields to their column widths, then add identity keys and an ``incomplete`` flag."""
    truncated_cols = {
        field.name: F.substring(field.name, 1, field.width) for field in _SIGN_UP_FIELDS
    }
    return requests.withColumns(truncated_cols).withColumns(
        {**identity_keys(), "incomplete": any_null(truncated_cols)}
    )


def with_new_ids(
    db: Database, sign_ups: DataFrame, order: str, last_member_id: int
) -> DataFrame:
    """Assign a ``member_id`` and ``person_id`` to accepted sign-ups and add ``is_new_person``."""
    existing_people = (
        db.table("people")
        .groupBy(identity_keys()["id_key"].alias("id_key"))
        .agg(F.min("person_id").alias("on_file"))
    )
    matched = lookup(sign_ups, existing_people, "id_key")
    df = matched.withColumn("is_new_person", is_accepted() & F.isnull("on_file"))
    df = assign_ids(df, "member_id", [order], last_member_id, where=is_accepted())
    df = assign_ids(
        df, "person_id", [order], db.highest_id(PEOPLE), F.col("is_new_person")
    )
    return df.withColumn(
        "person_id", F.when(is_accepted(), F.coalesce("on_file", "person_id"))
    )


def build_new_people(sign_ups: DataFrame) -> DataFrame:
    return sign_ups.filter("is_new_person").select(*PEOPLE.columns)


def build_new_members(sign_ups: DataFrame) -> DataFrame:
    accepted = sign_ups.filter(is_accepted()).withColumnRenamed(
        "requested_at", "created_at"
    )
    return apply_defaults(accepted, MEMBERS)


def _resolve_key_conflicts(sign_ups: DataFrame) -> DataFrame:
    """Add ``status``, resolving national id and email conflicts among otherwise valid sign-ups."""
    eligible = sign_ups.filter(
        ~(F.col("incomplete") | F.col("id_taken") | F.col("email_taken"))
    )
    granted = grant_claims(
        eligible.select(
            F.col("request_id").alias("claimant"),
            F.explode(F.array("id_key", "email_key")).alias("key"),
        )
    )
    for key_type in ("id", "email"):
        winners = granted.select("key", "claimant").toDF(
            f"{key_type}_key", f"{key_type}_winner"
        )
        sign_ups = lookup(sign_ups, winners, f"{key_type}_key")
    status = first_match(
        MISSING_FIELD=F.col("incomplete"),
        DUPLICATE_NATIONAL_ID=F.col("id_taken")
        | (F.col("id_winner") < F.col("request_id")),
        DUPLICATE_EMAIL=F.col("email_taken")
        | (F.col("email_winner") < F.col("request_id")),
        otherwise="ACCEPTED",
    )
    sign_up_cols = [field.name for field in _SIGN_UP_FIELDS]
    return sign_ups.select(
        "request_id", "requested_at", *sign_up_cols, "id_key", status.alias("status")
    )
