"""Jobs that rewrite whole tables: snapshot publishing, clustering and a backfill."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import as_date, month_label
from turnstile.operators.rows import union_all
from turnstile.relations import with_covering_pass
from turnstile.schema import STORED_TABLES, VISITS, Table
from turnstile.sources.database import Database, FolderPath
from turnstile.sources.scratch import materialize
from turnstile.sources.writes import Replace


def publish_snapshot(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Copy the stored tables unchanged into a new snapshot, and return its column statistics.

    Fails before writing if a declared column is missing or has the wrong type. The copy also
    compacts tables that appends have spread over many folders. Returns the row and null counts of
    every column, read back from the published snapshot.
    """
    db = Database(spark, data_dir, out_dir)
    db.verify(*STORED_TABLES)
    db.publish(*(Replace(table.name, db.table(table.name)) for table in STORED_TABLES))
    return union_all(
        _column_counts(db.table(table.name), table) for table in STORED_TABLES
    )


def write_clustered(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Cluster visits and passes so that reads by member and date skip most files.

    Visits are partitioned by month. Files hold sorted ranges of member and time, so Parquet
    statistics enable data skipping; a skewed member key simply spans several files. Returns
    statistics for each folder, read back from the written data.
    """
    db = Database(spark, data_dir, out_dir)
    visit_order = ["member_id", "entered_at", "visit_id"]
    pass_order = ["member_id", "start_date", "end_date", "pass_id"]
    db.publish(
        Replace("visits", db.table("visits"), visit_order, month_of="entered_at"),
        Replace("passes", db.table("passes"), pass_order),
    )

    count_aggs = (
        F.count("*").alias("row_count"),
        F.count_distinct("member_id").alias("member_count"),
    )
    visits = db.table("visits").withColumn("file", F.input_file_name())
    visit_stats = visits.groupBy(month_label("entered_at").alias("folder")).agg(
        F.lit("visits").alias("table_name"),
        *count_aggs,
        as_date(F.min("entered_at")).alias("first_day"),
        as_date(F.max("entered_at")).alias("last_day"),
        F.count_distinct("file").alias("file_count"),
    )
    passes = db.table("passes")
    pass_stats = passes.agg(
        F.lit("passes").alias("table_name"),
        F.lit("all").alias("folder"),
        *count_aggs,
        F.min("start_date").alias("first_day"),
        F.max("end_date").alias("last_day"),
        F.lit(len(passes.inputFiles())).alias("file_count"),
    )
    return pass_stats.unionByName(visit_stats)


def backfill_visit_passes(
    spark: SparkSession, data_dir: FolderPath, *, out_dir: FolderPath | None = None
) -> DataFrame:
    """Backfill ``pass_id`` on visits recorded without one, and return those visits.

    A visit gets the pass that check-in would have charged that day, regardless of the current
    state of the member's passes. ``pass_id`` stays null if no pass covered the day.
    """
    db = Database(spark, data_dir, out_dir)
    visits = db.table("visits")
    incomplete = visits.filter(F.isnull("pass_id")).withColumn(
        "visit_date", as_date("entered_at")
    )
    enriched = with_covering_pass(incomplete, db.table("passes"))
    backfilled = materialize(
        enriched.select(
            "visit_id", "member_id", "entered_at", "candidate_count", "chosen.pass_id"
        )
    )
    complete = visits.filter(F.isnotnull("pass_id"))
    db.publish(
        Replace("visits", complete.unionByName(backfilled.select(*VISITS.columns)))
    )
    return backfilled


def _column_counts(rows: DataFrame, table: Table) -> DataFrame:
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in table.columns)
    counts = rows.agg(F.count("*").alias("row_count"), *null_counts)
    per_column = counts.unpivot("row_count", table.columns, "column_name", "null_count")
    return per_column.select(
        F.lit(table.name).alias("table_name"), "column_name", "row_count", "null_count"
    )
