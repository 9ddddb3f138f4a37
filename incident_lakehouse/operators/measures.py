"""Shared aggregate measures of the dashboard.

"Incidents" counts distinct non-NULL ``incident_id``; sums run over view rows,
so fanned-out rows count each time; averages skip NULL (and NaN for downtime).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def incidents(col: str = "incident_id") -> Column:
    return F.count_distinct(F.col(col))


def money_sum(col: str) -> Column:
    """Exact decimal sum of the non-NULL values; NULL when there are none."""
    return F.sum(F.col(col)).cast(MONEY)


def avg_money(col: str) -> Column:
    """Exact sum over the count of present values, as double."""
    return F.try_divide(F.sum(F.col(col)).cast("double"), F.count(F.col(col)).cast("double"))


def non_nan(col: str) -> Column:
    c = F.col(col)
    return F.when(~F.isnan(c), c)


def avg_skip_nan(col: str) -> Column:
    return F.avg(non_nan(col))


def kpi_measures() -> list[Column]:
    """incidents, total_loss_usd, avg_loss_usd, avg_downtime_hours."""
    return [
        incidents().alias("incidents"),
        money_sum("total_loss_usd").alias("total_loss_usd"),
        avg_money("total_loss_usd").alias("avg_loss_usd"),
        avg_skip_nan("downtime_hours").alias("avg_downtime_hours"),
    ]


def per_incident_rollup(
    df: DataFrame,
    by: Sequence[str],
    flags: dict[str, Column],
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Aggregate to one row per group and incident, then per group.

    Counting several conditional distinct incidents at once would make Spark
    expand every row once per distinct aggregate.  Instead the first level
    groups by ``by + incident_id`` (partially aggregated before its shuffle),
    recording whether any row of the incident meets each flag condition and
    partial sums; the second level counts incidents per flag and adds the sums.
    The result has ``by``, ``incidents``, one count per flag and each sum.
    """
    sums = sums or {}
    first = df.groupBy(*by, "incident_id").agg(
        *[F.max(cond.cast("int")).alias(f"_f_{name}") for name, cond in flags.items()],
        *[F.sum(expr).alias(f"_s_{name}") for name, expr in sums.items()],
    )
    has_id = F.col("incident_id").isNotNull()
    return first.groupBy(*by).agg(
        F.count(F.col("incident_id")).alias("incidents"),
        *[F.count(F.when(has_id & (F.col(f"_f_{name}") == 1), F.lit(1))).alias(name) for name in flags],
        *[F.sum(F.col(f"_s_{name}")).alias(name) for name in sums],
    )
