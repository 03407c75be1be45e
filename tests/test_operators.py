import statistics
from datetime import date
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from groovelake.errors import SchemaError
from groovelake.operators import correlation
from groovelake.operators.conform import (
    require_columns,
    split_by_cutoffs,
    conform_to_schema,
)
from groovelake.operators.dedup import keep_first, keep_last
from groovelake.operators.joins import (
    anti_join,
    semi_join_wide,
    as_of_join,
    find_skewed_keys,
    join_dimension,
    apply_bloom_filter,
)
from groovelake.operators.ranking import exact_quantiles, with_global_row_number
from groovelake.operators.series import find_date_island_starts, with_inferred_years
from tests.support.compare import assert_same_rows, rows_of
from tests.support.plans import (
    largest_partition_share,
    physical_plan,
    find_scalability_risks,
)


def make_skewed_df(session, num_rows=60_000):
    """Build a skewed DataFrame where a third of the rows have key 0, a third a null key, and the rest unique keys."""
    bucket = F.col("id") % 3
    return session.range(num_rows).withColumn(
        "key", F.when(bucket == 0, 0).when(bucket == 1, F.col("id"))
    )


def test_plan_check_detects_cross_joins_and_global_windows(spark):
    df = make_skewed_df(spark)
    assert find_scalability_risks(
        df.join(df.toDF("other", "other_key"), F.col("id") < F.col("other"))
    )
    assert find_scalability_risks(
        df.withColumn("place", F.row_number().over(Window.orderBy("id")))
    )
    assert not find_scalability_risks(keep_last(df, ["key"], ["id"]).agg(F.sum("id")))


def test_keep_first_and_last_treat_null_as_a_key(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, None), ("k", 1, "c")],
        "key string, n int, value string",
    )
    assert rows_of(keep_last(df, ["key"], ["n"]), "value") == [(None,), ("c",)]
    assert rows_of(keep_first(df, ["key"], ["n"]), "value") == [("a",), ("c",)]


def test_dedup_applies_partial_group_limit_before_shuffle(spark):
    pre_shuffle_plan = physical_plan(
        keep_last(make_skewed_df(spark), ["key"], ["id"])
    ).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_join_dimension_respects_broadcast_threshold(spark, cluster):
    def get_final_join(session):
        plan = physical_plan(
            join_dimension(
                make_skewed_df(session),
                session.range(100).toDF("key"),
                ["key"],
                spread_by="id",
            )
        )
        return next(line for line in plan.splitlines() if "Join" in line)

    assert "Broadcast" in get_final_join(spark)
    assert "Broadcast" not in get_final_join(cluster)


def test_table_near_size_threshold_is_broadcast_only_for_much_larger_left_side(
    cluster, tmp_path
):
    cluster.range(0, 20_000, 1, 1).toDF("key").write.parquet(str(tmp_path / "keys"))
    keys = cluster.read.parquet(str(tmp_path / "keys"))
    compressed_bytes = sum(
        file.stat().st_size for file in (tmp_path / "keys").iterdir()
    )
    cluster.conf.set("spark.sql.autoBroadcastJoinThreshold", 2 * compressed_bytes)
    small_df = cluster.range(19_999, 20_001).toDF("key")
    large_df = cluster.range(10**7).toDF("key")

    joined = join_dimension(
        small_df, keys.withColumn("known", F.col("key") >= 0), ["key"]
    )
    unmatched = anti_join(small_df, keys, ["key"])
    assert "Broadcast" not in physical_plan(joined) + physical_plan(unmatched)
    assert set(rows_of(joined)) == {(19_999, True), (20_000, None)} and rows_of(
        unmatched
    ) == [(20_000,)]
    assert "BroadcastHashJoin" in physical_plan(join_dimension(large_df, keys, ["key"]))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join_and_reduces_skew(cluster, how):
    df = make_skewed_df(cluster)
    dimension = cluster.range(50_000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("value")
    )
    salted = join_dimension(df, dimension, ["key"], spread_by="id", how=how)
    unsalted = df.join(dimension, "key", how)
    assert rows_of(salted) == rows_of(unsalted, *salted.columns)
    assert largest_partition_share(salted) < 0.3 < largest_partition_share(unsalted)


def test_salted_join_distributes_duplicate_rows_across_partitions(cluster):
    df = cluster.range(0, 60_000, numPartitions=32).select(
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    joined = join_dimension(
        df.toDF("id"), cluster.range(60_000), ["id"], spread_by="id"
    )
    assert joined.count() == 60_000 and largest_partition_share(joined) < 0.3


def test_salted_join_handles_mixed_integer_key_types_and_empty_input(cluster):
    dimension = cluster.range(10).select(F.col("id").cast("int").alias("key"))
    assert (
        join_dimension(
            make_skewed_df(cluster, 600),
            dimension,
            ["key"],
            spread_by="id",
            how="inner",
        ).count()
        == 203
    )
    assert join_dimension(
        make_skewed_df(cluster, 0), dimension, ["key"], spread_by="id", costly=True
    ).isEmpty()


def test_only_skewed_keys_are_salted(cluster):
    assert rows_of(find_skewed_keys(make_skewed_df(cluster), ["key"]), "_pieces") == [
        (11,),
        (11,),
    ]


def test_anti_join_is_null_safe(spark):
    incoming = spark.createDataFrame(
        [(1, None), (2, None), (1, "a")], "day int, ad string"
    )
    existing = spark.createDataFrame([(1, None)], "day int, ad string")
    assert rows_of(anti_join(incoming, existing, ["day", "ad"])) == [
        (1, "a"),
        (2, None),
    ]


def test_as_of_join_selects_effective_rate(cluster):
    days = [date(2025, 1, day) for day in (1, 2, 4, 5, 30)]
    entries = [("EUR", day) for day in (*days, None)] + [("XXX", days[2])]
    df = cluster.createDataFrame(entries, "unit string, day date")
    rates = cluster.createDataFrame(
        [("EUR", days[1], 10), ("EUR", days[3], 20)],
        "unit string, since date, rate int",
    )
    joined = as_of_join(df, rates, "unit", "day", "since", spread_by="day")
    assert [row[-1] for row in rows_of(joined)] == [20, None, 10, 10, 20, 20, None]


def test_as_of_join_does_not_expand_calendar_for_far_future_rate(spark):
    df = spark.createDataFrame([("EUR", date(2025, 1, 5))], "unit string, day date")
    rate_rows = [("EUR", date(2025, 1, 1), 10), ("EUR", date(9999, 12, 31), 20)]
    rates = spark.createDataFrame(rate_rows, "unit string, since date, rate int")
    joined = as_of_join(df, rates, "unit", "day", "since", spread_by="day")
    assert rows_of(joined, "rate") == [(10,)]
    assert spark.read.parquet(*joined.inputFiles()).count() == 1


def test_semi_join_applies_bloom_filter_before_shuffle(cluster):
    df = cluster.range(200_000)
    keys = cluster.range(0, 200_000, 40).select(F.col("id").cast("int"))
    assert 5000 <= apply_bloom_filter(df, keys, ["id"]).count() < 5010
    assert rows_of(semi_join_wide(df, keys, ["id"])) == rows_of(keys)
    pre_shuffle_plan = physical_plan(semi_join_wide(df, keys, ["id"])).split(
        "Exchange hashpartitioning"
    )[1]
    assert "BroadcastHashJoin" in pre_shuffle_plan


def test_find_skewed_keys_accepts_preaggregated_counts(cluster):
    key_counts = make_skewed_df(cluster).groupBy("key").agg(F.count("*").alias("_rows"))
    assert rows_of(find_skewed_keys(key_counts, ["key"])) == rows_of(
        find_skewed_keys(make_skewed_df(cluster), ["key"])
    )


def test_global_row_number_is_consecutive_and_avoids_single_partition(cluster):
    numbered = with_global_row_number(
        make_skewed_df(cluster, 3000), [F.desc("key"), "id"], "place", after=2**40
    )
    ordered = sorted(
        rows_of(numbered, "key", "id", "place"),
        key=lambda row: (row[0] is None, -(row[0] or 0), row[1]),
    )
    assert [row[2] for row in ordered] == list(range(2**40 + 1, 2**40 + 3001))
    assert largest_partition_share(numbered) < 0.3


def test_exact_quantiles_match_numpy(cluster):
    rng = Random(3)
    groups = {
        "wide": [rng.lognormvariate(0, 8) * rng.choice([-1, 1]) for _ in range(3000)],
        "narrow": [1e9 + rng.randrange(500) for _ in range(1000)],
        "mostly zero": [0.0] * 900 + [float(i) for i in range(100)],
        "single": [4.0],
        "pair": [1.0, 1000.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    quantiles = {"least": 0.0, "lower": 0.25, "median": 0.5, "high": 0.95, "most": 1.0}
    actual = exact_quantiles(
        cluster.createDataFrame(rows, "name string, value double"),
        ["name"],
        "value",
        quantiles,
    )
    expected = [
        (name, *map(float, np.quantile(values, list(quantiles.values()))))
        for name, values in groups.items()
    ]
    assert_same_rows(rows_of(actual), expected)


def test_pairwise_correlations_match_python_and_run_in_jvm(cluster):
    rng = Random(7)
    series = {
        "far from zero": {day: 3e6 + rng.randrange(3) for day in range(200)},
        "heavy tail": {day: rng.lognormvariate(0, 6) for day in range(0, 300, 2)},
        "flat where shared": {
            day: 0.1 if day < 300 else float(day) for day in range(150, 400)
        },
        "Once": {0: 1.0},
        "été": {day: float(-day) for day in range(290, 400)},
        "alone": {1000: 1.0},
    }
    rows = [
        (name, day, value)
        for name, values in series.items()
        for day, value in values.items()
    ]
    expected = []
    for left, right in combinations(sorted(series), 2):
        if days := list(series[left].keys() & series[right].keys()):
            samples = [[series[name][day] for day in days] for name in (left, right)]
            has_variance = all(len(set(sample)) > 1 for sample in samples)
            expected.append(
                (
                    left,
                    right,
                    len(days),
                    statistics.correlation(*samples) if has_variance else None,
                )
            )
    df = cluster.createDataFrame(rows, "name string, day int, value double")
    actual = correlation.compute_pairwise_correlations(df, "name", ["day"], ["value"])
    assert_same_rows(rows_of(actual), expected)
    assert "Arrow" not in physical_plan(actual)


def test_new_date_island_starts_only_when_max_gap_is_exceeded(spark):
    days = [
        date(2025, 1, 1),
        date(2025, 1, 1),
        date(2025, 1, 31),
        date(2025, 3, 3),
        date(2025, 3, 4),
        None,
    ]
    dates = spark.createDataFrame([(day,) for day in days], "day date")
    assert rows_of(find_date_island_starts(dates, "day", 30)) == [
        (days[0],),
        (days[3],),
    ]


def test_years_are_inferred_across_year_boundary(spark):
    raw_dates = [
        "December 31",
        "Total",
        "January 1",
        "2020-05-05",
        "February 29",
        "March 1",
        "March 1",
    ]
    df = spark.createDataFrame(
        [(1, *entry) for entry in enumerate(raw_dates)],
        "file int, row int, text string",
    )
    days = [
        day
        for _, day in rows_of(
            with_inferred_years(df, ["file"], "row", "text", "day", 2024), "row", "day"
        )
    ]
    expected = [
        "2024-12-31",
        None,
        "2025-01-01",
        "2020-05-05",
        None,
        "2025-03-01",
        "2026-03-01",
    ]
    assert days == [day and date.fromisoformat(day) for day in expected]


def test_split_by_cutoffs_assigns_each_row_to_one_batch(spark):
    days = [date(2025, month, 1) for month in (1, 2, 3)]
    batches = split_by_cutoffs(
        spark.createDataFrame([(day,) for day in (*days, None)], "day date"),
        "day",
        days[1:],
    )
    assert [rows_of(batch) for batch in batches] == [
        [(days[0],)],
        [(days[1],)],
        [(None,), (days[2],)],
    ]


def test_conforms_to_schema_and_validates_required_columns(spark):
    df = spark.createDataFrame([("7", "x")], "plays string, extra string")
    assert rows_of(
        conform_to_schema(
            df, {"streams": "bigint", "artist": "string"}, {"streams": "plays"}
        )
    ) == [(7, None)]
    with pytest.raises(SchemaError, match="artist, date"):
        require_columns(df, ["artist", "plays", "date"])
