"""Recommended Spark session configuration and Turnstile-specific settings."""

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.turnstile.taskRows"
ROUND_ROWS_SETTING = "spark.turnstile.turnRows"
DEFAULT_TASK_ROWS = 100_000

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Results do not depend on any of them."""
    builder = SparkSession.builder.appName("turnstile")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per key in a single task before the key is split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_round_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process sequentially and hold in memory.

    Defaults to ``get_task_row_limit``.
    """
    return int(spark.conf.get(ROUND_ROWS_SETTING, str(get_task_row_limit(spark))))
