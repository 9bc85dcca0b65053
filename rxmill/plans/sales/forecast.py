"""Monthly prescription forecasts, fitted on each drug's full history.

As in Croston's method for intermittent demand, demand size and demand probability are estimated
separately, so zero-sales months do not bias a launch forecast downward. Demand size is a linear
trend times an annual seasonal factor. Both are closed-form least-squares fits written as window
functions partitioned by drug, so all drugs are fitted in parallel.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxmill.functions.dates import date_literal, calendar_months_between
from rxmill.functions.numbers import clamp, ratio

# Minimum history needed to fit seasonality, and the maximum amplitude of its sine and cosine terms
# as a fraction of the trend. The cap keeps the seasonal factor positive.
_MIN_SEASONALITY_MONTHS = 18
_MAX_SEASONAL_AMPLITUDE = 0.5

# Monthly exponential decay factors for the final trend fit and the seasonal fit.
_TREND_DISCOUNT = 0.9
_SEASONAL_DISCOUNT = 0.99

# Ridge penalty that shrinks the slope for short histories, where it is mostly noise.
_SLOPE_SHRINKAGE = 20.0


def _sum_over_history(value: Column) -> Column:
    """Sum ``value`` over the drug's historical months with sales."""
    return F.sum(F.when(F.col("step") < 0, value)).over(Window.partitionBy("drug_name"))


def _recency_weight(discount: float) -> Column:
    """Return a weight that decays exponentially from 1 at the drug's last month with sales."""
    return F.pow(F.lit(discount), F.abs(F.col("last_step") - F.col("step")))


def _with_robustness_weight(series: DataFrame) -> DataFrame:
    """Add ``trust``, which downweights isolated spikes but not sustained increases.

    Each month is compared with the median of itself and its two nearest months with sales.
    """
    window = Window.partitionBy("drug_name", F.col("step") < 0).orderBy("step")
    prev_rate = F.coalesce(
        F.lag("rate").over(window), F.lead("rate", 2).over(window), "rate"
    )
    next_rate = F.coalesce(
        F.lead("rate").over(window), F.lag("rate", 2).over(window), "rate"
    )
    median_rate = F.sort_array(F.array(prev_rate, "rate", next_rate))[1]
    return series.withColumn(
        "trust", F.least(ratio(2 * median_rate, "rate") ** 2, F.lit(1.0))
    )


def _with_trend(series: DataFrame, value: Column, discount: float) -> DataFrame:
    """Add ``trend``, a weighted least-squares linear fit to historical values, floored at zero."""
    offset = F.col("lag")
    level = F.col("level")
    weight = F.col("trust") * _recency_weight(discount)
    centered = series.withColumns(
        {
            "lag": F.col("step")
            - ratio(
                _sum_over_history(weight * F.col("step")), _sum_over_history(weight)
            ),
            "level": ratio(
                _sum_over_history(weight * value), _sum_over_history(weight)
            ),
        }
    )
    slope = _sum_over_history(weight * offset * value) / (
        _sum_over_history(weight * offset * offset) + _SLOPE_SHRINKAGE
    )
    return centered.withColumn("trend", F.greatest(level + slope * offset, F.lit(0.0)))


def _with_seasonality(series: DataFrame) -> DataFrame:
    """Add ``season``, a multiplicative factor from annual Fourier terms fit to trend residuals."""
    angle = F.month("month") * (2 * math.pi / 12)
    weight = F.col("trust") * _recency_weight(_SEASONAL_DISCOUNT)
    seasonal_factor = F.lit(1.0)
    for term in (F.sin(angle), F.cos(angle)):
        regressor = F.col("trend") * term
        numerator = _sum_over_history(
            weight * regressor * (F.col("rate") - F.col("trend"))
        )
        amplitude = ratio(numerator, _sum_over_history(weight * regressor * regressor))
        seasonal_factor += term * clamp(
            F.zeroifnull(amplitude), -_MAX_SEASONAL_AMPLITUDE, _MAX_SEASONAL_AMPLITUDE
        )
    has_enough_history = _sum_over_history(F.lit(1)) >= _MIN_SEASONALITY_MONTHS
    return series.withColumn(
        "season", F.when(has_enough_history, seasonal_factor).otherwise(1.0)
    )


def _with_sales_probability(series: DataFrame) -> DataFrame:
    """Add ``chance``, the probability of any sales given whether the latest month had sales."""
    step = F.col("step")
    window = Window.partitionBy("drug_name").orderBy("step")
    weight = F.pow(F.lit(_TREND_DISCOUNT), -step - 1)
    gap = F.col("pause")
    # Each month after the first is a trial that follows either a month with sales or one without.
    trials = (1 - F.pow(F.lit(_TREND_DISCOUNT), -F.col("first_step") - 1)) / (
        1 - _TREND_DISCOUNT
    )
    trials_after_sales = _sum_over_history(
        F.when(step < -1, weight / _TREND_DISCOUNT).otherwise(0.0)
    )
    # Add a pseudocount of one success, so a newly launched drug is expected to keep selling.
    p_continue = (_sum_over_history(F.when(gap == 0, weight).otherwise(0.0)) + 1) / (
        trials_after_sales + 1
    )
    p_resume = ratio(
        _sum_over_history(F.when(gap > 0, weight).otherwise(0.0)),
        trials - trials_after_sales,
    )
    probability = F.when(F.col("last_step") == -1, p_continue).otherwise(p_resume)
    series_with_gaps = series.withColumn("pause", step - F.lag(step).over(window) - 1)
    return series_with_gaps.withColumn("chance", F.zeroifnull(probability))


def _monthly_series(sales: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """List each drug's past sales months and forecast months; ``step`` is 0 at ``first_month``."""
    start = date_literal(first_month)
    step = F.col("step")
    sales_step = F.when((step < 0) & (F.col("trx") > 0), step)
    return (
        sales.dropna(subset=["drug_name", "txn_date", "trx"])
        .groupBy("drug_name", calendar_months_between(start, "txn_date").alias("step"))
        .agg(F.sum("trx").alias("trx"))
        .groupBy("drug_name")
        .agg(
            F.bool_or(step < 0).alias("has_history"),
            F.collect_list(sales_step).alias("sold"),
            F.map_from_entries(F.collect_list(F.struct("step", "trx"))).alias(
                "trx_by_step"
            ),
        )
        .where("has_history")
        .withColumns(
            {"first_step": F.array_min("sold"), "last_step": F.array_max("sold")}
        )
        .withColumn(
            "step",
            F.explode(F.concat("sold", F.sequence(F.lit(0), F.lit(horizon - 1)))),
        )
        .select(
            "drug_name",
            "step",
            "first_step",
            "last_step",
            F.add_months(start, "step").alias("month"),
            F.zeroifnull(F.try_element_at("trx_by_step", "step")).alias("actual_trx"),
        )
    )


def forecast_demand(sales: DataFrame, first_month: date, horizon: int) -> DataFrame:
    """Return ``forecast_trx`` and ``actual_trx`` for ``horizon`` months, fitted on prior months."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    days_in_month = F.dayofmonth(F.last_day("month"))
    series = _monthly_series(sales, first_month.replace(day=1), horizon)
    series = _with_sales_probability(
        _with_robustness_weight(
            series.withColumn("rate", ratio("actual_trx", days_in_month))
        )
    )
    seasonal = _with_seasonality(_with_trend(series, F.col("rate"), _SEASONAL_DISCOUNT))
    fitted = _with_trend(seasonal, F.col("rate") / F.col("season"), _TREND_DISCOUNT)
    forecast = F.col("chance") * F.col("trend") * F.col("season") * days_in_month
    return fitted.where(F.col("step") >= 0).select(
        "drug_name", "month", "actual_trx", forecast.alias("forecast_trx")
    )
