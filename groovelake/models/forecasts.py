"""Revenue forecasts. Spark aggregates royalty statements into monthly time series, which are fitted in parallel."""

from datetime import date, datetime
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groovelake.analytics.finance import convert_to_usd, aggregate_monthly_revenue
from groovelake.functions.dates import month_index
from groovelake.functions.numbers import zero_if_null, safe_divide
from groovelake.functions.text import folded
from groovelake.runtime import materialize
from groovelake.settings import CAPTURED_AT, FORECAST_TEST_START
from groovelake.sinks.lake import Lake
from groovelake.sources.tables import read_table, read_tables

MONTHS_PER_YEAR = 12
SCENARIOS = ("best", "base", "worst")
# Smoothing parameter grid for level, trend and seasonality. A few years of monthly data don't justify a finer grid.
SMOOTHING_GRID = tuple(
    product((0.02, 0.1, 0.2, 0.35, 0.5, 0.8), (0.0, 0.05, 0.15), (0.0, 0.1, 0.3))
)
FITTED_PARAMS_SCHEMA = "alpha double, beta double, gamma double, level double, growth double, seasons array<double>"


def estimate_initial_state(revenue: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Estimate the level, monthly growth factor and 12 seasonal factors by harmonic regression on log revenue.

    Twelve independent seasonal factors would overfit a few years of monthly data, so the number of Fourier terms is
    selected by the Bayesian information criterion (BIC).
    """
    months = np.arange(len(revenue))
    log_revenue = np.log(revenue)
    angle = 2 * np.pi * months / MONTHS_PER_YEAR
    fourier_terms = np.column_stack(
        [
            trig_fn(harmonic * angle)
            for harmonic in range(1, 7)
            for trig_fn in (np.cos, np.sin)
        ]
    )

    def fit_regression(num_terms: int) -> tuple[float, np.ndarray]:
        design_matrix = np.column_stack(
            [np.ones(len(months)), months + 1, fourier_terms[:, :num_terms]]
        )
        coefs = np.linalg.lstsq(design_matrix, log_revenue)[0]
        mse = np.mean((log_revenue - design_matrix @ coefs) ** 2) + 1e-12
        return len(months) * np.log(mse) + num_terms * np.log(len(months)), coefs

    _, (level, growth, *fourier_coefs) = min(
        map(fit_regression, (2, 4, MONTHS_PER_YEAR - 1)), key=lambda fit: fit[0]
    )
    return (
        np.exp(level),
        np.exp(growth),
        np.exp(fourier_terms[:MONTHS_PER_YEAR, : len(fourier_coefs)] @ fourier_coefs),
    )


def fit_holt_winters(revenue: np.ndarray) -> dict:
    """Fit a Holt-Winters model with multiplicative trend and yearly seasonality to a positive monthly series.

    A vectorized grid search selects the smoothing parameters with the lowest one-step-ahead error. `seasons` starts
    at the first month after the series.
    """
    alpha, beta, gamma = np.array(SMOOTHING_GRID).T
    level, growth, seasons = (
        np.multiply.outer(initial, np.ones(len(alpha)))
        for initial in estimate_initial_state(revenue)
    )
    sse = np.zeros(len(alpha))
    for month, actual in enumerate(revenue):
        season = seasons[month % MONTHS_PER_YEAR]
        expected = level * growth
        sse += np.log(actual / (expected * season)) ** 2
        smoothed = alpha * actual / season + (1 - alpha) * expected
        level, growth = smoothed, beta * smoothed / level + (1 - beta) * growth
        seasons[month % MONTHS_PER_YEAR] = gamma * actual / level + (1 - gamma) * season
    best_index = sse.argmin()
    candidate_params = {
        "alpha": alpha,
        "beta": beta,
        "gamma": gamma,
        "level": level,
        "growth": growth,
    }
    forecast_seasons = np.roll(seasons[:, best_index], -len(revenue))
    return {name: values[best_index] for name, values in candidate_params.items()} | {
        "seasons": forecast_seasons
    }


def revenue_forecast_seasonal(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    forecast_start: date = FORECAST_TEST_START,
    training_months: int = 30,
    horizon: int = 6,
) -> DataFrame:
    """Forecast each store's monthly revenue with Holt-Winters and backtest it against actuals.

    Only stores with positive revenue in every training month are included, because seasonality is multiplicative.
    """
    lines = read_table(spark, data_dir, "royalty_lines").dropna(subset="store")
    start = F.lit(forecast_start)
    in_date_range = F.col("sale_date").between(
        F.add_months(start, -training_months), F.add_months(start, horizon) - 1
    )
    monthly_revenue = materialize(
        aggregate_monthly_revenue(lines.where(in_date_range), "store")
    )
    series = (
        monthly_revenue.where(
            (F.col("month_start") < start) & (F.col("revenue_usd") > 0)
        )
        .groupBy("store")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("month_start", "revenue_usd"))
            ).revenue_usd.alias("revenue")
        )
        .where(F.size("revenue") == training_months)
    )

    @F.pandas_udf(FITTED_PARAMS_SCHEMA)
    def fit(revenues: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fit_holt_winters(revenue) for revenue in revenues])

    lake = Lake(spark, root)
    fitted = series.select(
        "store", fit(F.col("revenue").cast("array<double>")).alias("fit")
    ).select("store", "fit.*")
    models = lake.snapshot("models/store_revenue").publish(fitted)
    months_ahead = F.col("months_ahead")
    forecasts = (
        models.withColumn(
            "months_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
        )
        .withColumn("month_start", F.add_months(start, months_ahead - 1))
        .join(monthly_revenue, ["store", "month_start"], "left")
        .select(
            "store",
            "month_start",
            zero_if_null("revenue_usd").alias("actual_usd"),
            (
                F.col("level")
                * F.pow("growth", months_ahead)
                * F.col("seasons")[(months_ahead - 1) % MONTHS_PER_YEAR]
            ).alias("forecast_usd"),
        )
    )
    error = F.col("forecast_usd") - F.col("actual_usd")
    metrics = forecasts.rollup("store").agg(
        F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )
    lake.report("store_revenue_backtest", metrics)
    return forecasts


def revenue_forecast_drift(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURED_AT,
    horizon: int = 12,
    min_months: int = 12,
) -> DataFrame:
    """Forecast each account's revenue as a random walk with drift in log space, starting in the month of `as_of`.

    The best and worst cases are one standard deviation from the base case. Months without positive revenue are
    excluded, and the change across such a gap is weighted by the gap's length.
    """
    start = F.lit(as_of.date().replace(day=1))
    lines = read_table(spark, data_dir, "royalty_lines").where(
        F.col("sale_date") < start
    )
    account_window = Window.partitionBy("account_id")
    ordered_window = account_window.orderBy("month")
    log_changes = (
        aggregate_monthly_revenue(lines, "account_id")
        .where(F.col("revenue_usd") > 0)
        .select(
            "account_id",
            month_index("month_start").alias("month"),
            F.ln("revenue_usd").alias("y"),
        )
        .withColumn("rise", F.col("y") - F.lag("y").over(ordered_window))
        .withColumn("gap", F.col("month") - F.lag("month").over(ordered_window))
        .withColumn(
            "drift",
            F.sum("rise").over(account_window) / F.sum("gap").over(account_window),
        )
        .withColumn(
            "squared_residual",
            (F.col("rise") - F.col("gap") * F.col("drift")) ** 2 / F.col("gap"),
        )
    )
    models = log_changes.groupBy("account_id").agg(
        F.count("*").alias("months"),
        F.max("drift").alias("drift"),
        F.sqrt(
            F.try_divide(F.sum("squared_residual"), F.count("squared_residual") - 1)
        ).alias("volatility"),
        F.max("month").alias("last_month"),
        F.max_by("y", "month").alias("last_y"),
    )
    months_ahead = month_index("month_start") - F.col("last_month")
    log_mean = F.col("last_y") + months_ahead * F.col("drift")
    log_stddev = F.col("volatility") * F.sqrt(months_ahead)
    forecast_months = F.sequence(
        start, F.add_months(start, horizon - 1), F.expr("INTERVAL 1 MONTH")
    )
    return (
        models.where(F.col("months") >= min_months)
        .withColumn("month_start", F.explode(forecast_months))
        .select(
            "account_id",
            "month_start",
            "drift",
            "volatility",
            F.exp(log_mean).alias("base_usd"),
            F.exp(log_mean + log_stddev).alias("best_usd"),
            F.exp(log_mean - log_stddev).alias("worst_usd"),
        )
    )


def profitability_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = CAPTURED_AT,
    cost_months: int = 12,
) -> DataFrame:
    """Project each account's monthly and cumulative profit under the best, base and worst revenue scenarios.

    Fees and operating costs are estimated from the `cost_months` before the forecast starts. Distributor fees keep
    their share of gross revenue from that period. Costs are the mean monthly bank spending in USD, excluding reversed
    entries; currency codes are case-insensitive. Entries missing a currency, exchange rate or date are excluded from
    costs and counted separately.
    """
    start = F.lit(as_of.date().replace(day=1))
    lookback_period = F.add_months(start, -cost_months), start - 1
    lines, entries, rates = read_tables(
        spark, data_dir, "royalty_lines", "bank_entries", "fx_rates"
    )
    is_recent = F.col("entry_date").between(*lookback_period)
    is_undated = F.isnull("entry_date")
    spending = entries.where(
        (is_recent | is_undated)
        & (F.col("amount") < 0)
        & ~folded("status").eqNullSafe("reversed")
    )
    costs = (
        convert_to_usd(
            spending.withColumn("currency", F.upper(F.trim("currency"))), rates
        )
        .groupBy("account_id")
        .agg(
            (
                -F.sum(F.when(is_recent, F.col("amount_usd"))).cast("double")
                / cost_months
            ).alias("cost_usd"),
            F.count_if(is_recent & F.isnull("amount_usd")).alias("unconverted_entries"),
            F.count_if(is_undated).alias("undated_entries"),
        )
    )
    fees = (
        lines.where(F.col("sale_date").between(*lookback_period))
        .groupBy("account_id")
        .agg(safe_divide(F.sum("fee_usd"), F.sum("earnings_usd")).alias("fee_share"))
    )
    cumulative_window = Window.partitionBy("account_id", "scenario").orderBy(
        "month_start"
    )
    return (
        revenue_forecast_drift(spark, data_dir, as_of)
        .withColumnsRenamed({f"{scenario}_usd": scenario for scenario in SCENARIOS})
        .unpivot(
            ["account_id", "month_start"], list(SCENARIOS), "scenario", "revenue_usd"
        )
        .join(fees, "account_id", "left")
        .withColumn("fee_usd", F.col("revenue_usd") * zero_if_null("fee_share"))
        .drop("fee_share")
        .join(costs, "account_id", "left")
        .fillna(0, costs.columns[1:])
        .withColumn(
            "profit_usd", F.col("revenue_usd") - F.col("fee_usd") - F.col("cost_usd")
        )
        .withColumn(
            "cumulative_profit_usd", F.sum("profit_usd").over(cumulative_window)
        )
    )
