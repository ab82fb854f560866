"""DataFrame utilities shared by several operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from turnstile.operators.joins import lookup
from turnstile.operators.ordering import RANGE_BUCKET, assign_range_buckets
from turnstile.sources.files import FileSystem
from turnstile.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_FILE_BYTES = 32 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_row(df: DataFrame, *exclude_cols: str) -> Column:
    """Pack the input columns into a ``row`` struct to avoid name collisions with operator columns."""
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name not in exclude_cols
    )
    return F.struct(*(f"`{name}`" for name in escaped_names)).alias("row")


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten ``row`` and append the other columns, which replace fields of the same name."""
    result_cols = [name for name in df.columns if name != "row"]
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in fields), *result_cols)


def packed_row_schema(df: DataFrame, columns_ddl: str) -> StructType:
    """Return a schema with the packed ``row`` struct followed by the columns in ``columns_ddl``."""
    return StructType([df.schema["row"], *StructType.fromDDL(columns_ddl)])


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    has_few_files = 0 < len(files) <= cores // 2
    if has_few_files and all(
        FileSystem(spark, file).size(file) <= _SMALL_FILE_BYTES for file in files
    ):
        return df.repartition(cores)
    return df


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and clean up the shuffle files used to compute it."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df)


def with_cumulative_offset(
    df: DataFrame, amount: Column, order: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``offset``: the exclusive running sum of ``amount`` per key, sorted by ``order``.

    Rows are summed in range buckets, so no task gets a whole key, or the whole table if there
    are no keys; only one total per bucket is carried over. Keys must not be null, and
    ``df`` is read twice.
    """
    bucketed = assign_range_buckets(df, [*keys, *order])
    totals = bucketed.groupBy(*keys, RANGE_BUCKET).agg(F.sum(amount).alias("total"))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = totals.select(
        *keys, RANGE_BUCKET, F.sum("total").over(preceding_buckets).alias("carried")
    )
    bucket_window = Window.partitionBy(*keys, RANGE_BUCKET).orderBy(*order)
    local_offset = F.sum(amount).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = lookup(
        bucketed.withColumn("offset", local_offset),
        bucket_offsets,
        [*keys, RANGE_BUCKET],
        "inner",
    )
    offset = F.zeroifnull("offset") + F.zeroifnull("carried")
    return joined.withColumn("offset", offset).drop(RANGE_BUCKET, "carried")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``text`` and the label columns for a deterministic sample of at most ``limit`` labels.

    ``labels`` has one row per ``doc_id``. The sample is bounded, so it is broadcast and the
    corpus is not shuffled.
    """
    sampled_labels = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
