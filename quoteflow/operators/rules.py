"""Comparing trading rules fairly: the best of many tries looks good by luck alone.

The deflated Sharpe ratio is the chance that a rule's Sharpe ratio lies above
what the best of as many worthless rules would reach, given how long and how
skewed its record is.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

EULER = 0.5772156649
RULE = ["threshold", "hold_rows"]


@F.pandas_udf(DoubleType())
def _normal_share(z: pd.Series) -> pd.Series:
    """Share of a standard normal distribution below ``z``."""
    return z.map(lambda x: math.erfc(-x / math.sqrt(2)) / 2, na_action="ignore")


def best_by_luck(tries: int) -> float:
    """Expected best of so many standard normal draws."""
    normal = NormalDist()
    return (1 - EULER) * normal.inv_cdf(1 - 1 / tries) + EULER * normal.inv_cdf(1 - 1 / (tries * math.e))


def deflated_sharpe(trades: DataFrame, rules: DataFrame, tries: int) -> DataFrame:
    """Profit and deflated Sharpe ratio of each row of ``rules`` (symbol, threshold, hold_rows).

    ``trades`` has the net profit of each trade by rule. A symbol has at most
    ``tries`` rules. What is undefined is null.
    """
    net = F.col("net")
    stats = trades.groupBy("symbol", *RULE).agg(
        F.count("*").alias("trades"), F.sum(net).alias("total_net"), F.try_divide(F.avg(net), F.stddev_samp(net)).alias("sharpe"),
        F.skewness(net).alias("skew"), (F.kurtosis(net) + 3).alias("kurt"),
    )
    stats = rules.join(stats, ["symbol", *RULE], "left").fillna({"trades": 0, "total_net": 0.0})
    of_symbol = Window.partitionBy("symbol")
    factors = F.array(*[F.lit(best_by_luck(n) if n > 1 else None).cast("double") for n in range(tries + 1)])
    luck = F.sqrt(F.var_samp("sharpe").over(of_symbol)) * F.get(factors, F.count("sharpe").over(of_symbol).cast("int"))
    sharpe = F.col("sharpe")
    spread = F.sqrt(1 - F.col("skew") * sharpe + (F.col("kurt") - 1) / 4 * sharpe * sharpe)
    z = F.try_divide((sharpe - F.col("luck_sharpe")) * F.sqrt(F.col("trades") - 1), spread)
    stats = stats.withColumn("luck_sharpe", luck).withColumn("deflated_z", z)
    stats = stats.withColumn("deflated_z", F.when(~F.isnan("deflated_z"), F.col("deflated_z")))
    return stats.select(
        "symbol", *RULE, "trades", "total_net", "sharpe", "luck_sharpe", "deflated_z", F.round(_normal_share("deflated_z"), 6).alias("deflated_sharpe")
    )
