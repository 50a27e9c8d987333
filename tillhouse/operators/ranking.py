"""Exact global ranks and running totals without a single-partition sort of the table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.numbers import to_money

# Bands per natural-log unit. The full decimal(22,2) range spans fewer than 48,000 bands.
_BANDS_PER_LOG = 512


def with_exclusive_prefix_sums(
    histogram: DataFrame,
    value_column: str,
    sum_columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_below`` for each of ``sum_columns``: its sum over rows with a smaller ``value_column``.

    ``histogram`` must have one row per ``by`` group and distinct value, so ties are already aggregated.
    Values are bucketed into logarithmic bands 0.2% wide, and each band is sorted independently. Only the
    band totals, whose count is bounded by the value's data type, go through a single running sum.
    """
    band_keys = [*by, "band"]
    banded = histogram.selectExpr(
        "*",
        f"floor(sign({value_column}) * log1p(abs({value_column})) * {_BANDS_PER_LOG}) AS band",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    cross_band_window = f"{'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY band {preceding_frame}"
    in_band_window = (
        f"PARTITION BY {', '.join(band_keys)} ORDER BY {value_column} {preceding_frame}"
    )
    offsets = (
        banded.groupBy(*band_keys)
        .agg(*(expr(f"sum({name}) AS {name}") for name in sum_columns))
        .selectExpr(
            *band_keys,
            *(
                f"coalesce(sum({name}) OVER ({cross_band_window}), 0) AS {name}_offset"
                for name in sum_columns
            ),
        )
    )
    # Repeated sums widen decimal precision until Spark reduces the scale, so cast back to the input type.
    dtypes = dict(histogram.dtypes)
    return banded.join(offsets, band_keys).selectExpr(
        *histogram.columns,
        *(
            f"""CAST({name}_offset AS {dtypes[name]})
                + CAST(coalesce(sum({name}) OVER ({in_band_window}), 0) AS {dtypes[name]}) AS {name}_below"""
            for name in sum_columns
        ),
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], num_quantiles: int
) -> DataFrame:
    """Add a score from 1 to ``num_quantiles`` for each metric, a SQL amount or count where higher is better.

    The score is ``1 + floor(num_quantiles * p)``, where ``p`` is the fraction of rows with a strictly lower
    value. Only the quantile thresholds are attached to the rows, which avoids a join that would be skewed
    by very common values.
    """
    stack_args = ", ".join(
        f"'{score_column}', {to_money(metric)}"
        for score_column, metric in metrics.items()
    )
    unpivoted = df.selectExpr(f"stack({len(metrics)}, {stack_args}) AS (score, merit)")
    histogram = unpivoted.groupBy("score", "merit").agg(expr("count(*) AS ties"))
    ranked = with_exclusive_prefix_sums(histogram, "merit", ["ties"], by=["score"])
    ranked = ranked.withColumn("everyone", df.selectExpr("count(*)").scalar())

    threshold_exprs, score_exprs = [], []
    for score_column, metric in metrics.items():
        for quantile in range(1, num_quantiles):
            quantile_condition = f"score = '{score_column}' AND {num_quantiles} * ties_below >= {quantile} * everyone"
            threshold_exprs.append(
                f"min(IF({quantile_condition}, merit, NULL)) AS {score_column}{quantile}"
            )
        thresholds_met = " + ".join(
            f"IF({metric} >= starts.{score_column}{quantile}, 1, 0)"
            for quantile in range(1, num_quantiles)
        )
        score_exprs.append(f"1 + {thresholds_met} AS {score_column}")
    with_thresholds = df.withColumn(
        "starts", ranked.selectExpr(f"struct({', '.join(threshold_exprs)})").scalar()
    )
    return with_thresholds.selectExpr(*df.columns, *score_exprs)
