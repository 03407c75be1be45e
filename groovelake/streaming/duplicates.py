"""Alert on duplicate ad rows as they arrive, rather than at the next nightly check."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from groovelake.quality.monitors import NATURAL_KEYS, find_duplicate_keys
from groovelake.sinks.lake import Lake
from groovelake.sinks.tables import ChangeLogTable
from groovelake.streaming.inbox import run_incremental, build_checkpointed_writer


def duplicate_alerts(lake: Lake) -> ChangeLogTable:
    """Return the alerts table maintained by `watch_ad_duplicates`."""
    return lake.change_log("validation/ad_duplicate_alerts", ["natural_key"])


def watch_ad_duplicates(
    ad_days: DataFrame, lake: Lake, lateness: str | None = None
) -> DataStreamWriter:
    """Emit an alert on the first duplicate of an ad set and date, and update it with each subsequent version.

    State consists of a count and two hashes per key and is retained indefinitely by default. A `lateness` such as
    "90 days" sets a watermark on `stat_date`, so older dates are evicted from state and no longer checked.
    """
    extra_group_keys = []
    if lateness:
        ad_days = ad_days.withColumn("day_began", F.col("stat_date").cast("timestamp"))
        ad_days = ad_days.withWatermark("day_began", lateness)
        extra_group_keys = [F.window("day_began", "1 day")]
    alerts = find_duplicate_keys(ad_days, NATURAL_KEYS["ad_days"], extra_group_keys)
    return build_checkpointed_writer(
        alerts, lake, "ad_duplicate_alerts", "update"
    ).foreachBatch(duplicate_alerts(lake).update)


def stream_duplicate_alerts(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    lateness: str | None = None,
) -> DataFrame:
    """Run streaming duplicate detection on the ad rows and return one alert per duplicated ad set and date.

    A `lateness` such as "90 days" bounds state by evicting older dates. Use the same value for the lifetime of a lake.
    """
    lake = Lake(spark, root)
    run_incremental(lake, watch_ad_duplicates, data_dir, "ad_days", lateness=lateness)
    return duplicate_alerts(lake).read()
