"""Bands and flags of the incident model.

Bands test their edges in order, so a value on an edge falls in the higher
band, and a missing value gets its own label: no band or flag is ever NULL.
Thresholds are integer literals so that decimal comparisons stay exact.

Like the cleaning rules, each rule is a Spark SQL expression (``*_sql``
functions compose text) and the public functions take column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .cleaning import literal, ref

# Revenue bands, USD: (upper edge, label) in ascending order, then the top label.
REVENUE_EDGES = [(10_000_000, "< 10M"), (100_000_000, "10M - <100M"), (1_000_000_000, "100M - <1B")]
REVENUE_TOP = "1B+"

# Employee size bands: (upper edge, label) in ascending order, then the top label.
EMPLOYEE_EDGES = [(100, "< 100"), (1_000, "100 - 999"), (10_000, "1,000 - 9,999")]
EMPLOYEE_TOP = "10,000+"

# Loss severity bands, USD.
LOSS_EDGES = [(10_000_000, "Low"), (50_000_000, "Medium")]
LOSS_TOP = "High"

# Record breach bands, records compromised.
RECORD_EDGES = [(100_000, "Low"), (1_000_000, "Medium")]
RECORD_TOP = "High"

UNKNOWN = "Unknown"

# Overall severity thresholds: (loss USD, records, downtime hours).
CRITICAL_THRESHOLDS = (50_000_000, 1_000_000, 72)
HIGH_THRESHOLDS = (10_000_000, 100_000, 24)


def band_sql(x: str, edges: Sequence[tuple[int, str]], top: str, unknown: str = UNKNOWN) -> str:
    """Label ``x`` by ascending upper edges; NULL gets ``unknown``."""
    whens = " ".join(f"WHEN {x} < {edge} THEN {literal(label)}" for edge, label in edges)
    return f"CASE WHEN {x} IS NULL THEN {literal(unknown)} {whens} ELSE {literal(top)} END"


def revenue_band_sql(x: str) -> str:
    return band_sql(x, REVENUE_EDGES, REVENUE_TOP)


def employee_size_band_sql(x: str) -> str:
    return band_sql(x, EMPLOYEE_EDGES, EMPLOYEE_TOP)


def loss_severity_band_sql(x: str) -> str:
    return band_sql(x, LOSS_EDGES, LOSS_TOP)


def record_breach_band_sql(x: str) -> str:
    return band_sql(x, RECORD_EDGES, RECORD_TOP)


def _reaches(x: str, threshold: int) -> str:
    """``x >= threshold`` where NULL never passes."""
    return f"coalesce({x} >= {threshold}, false)"


def _hours_reach(x: str, threshold: int) -> str:
    """Downtime at or above ``threshold``; NULL and NaN never pass."""
    return f"coalesce(NOT isnan({x}) AND {x} >= {threshold}, false)"


def severity_band_sql(loss: str, records: str, hours: str) -> str:
    """Critical, High, Medium (some measure known, NaN included) or Low (none)."""
    loss_c, rec_c, hrs_c = CRITICAL_THRESHOLDS
    loss_h, rec_h, hrs_h = HIGH_THRESHOLDS
    return (
        f"CASE WHEN {_reaches(loss, loss_c)} OR {_reaches(records, rec_c)} OR {_hours_reach(hours, hrs_c)} "
        f"THEN 'Critical' "
        f"WHEN {_reaches(loss, loss_h)} OR {_reaches(records, rec_h)} OR {_hours_reach(hours, hrs_h)} "
        f"THEN 'High' "
        f"WHEN {loss} IS NOT NULL OR {records} IS NOT NULL OR {hours} IS NOT NULL THEN 'Medium' "
        f"ELSE 'Low' END"
    )


def is_ransom_case_sql(demanded: str, paid: str) -> str:
    return f"({demanded} IS NOT NULL OR {paid} IS NOT NULL)"


def is_data_breach_sql(records: str) -> str:
    return f"({records} IS NOT NULL)"


def is_operational_disruption_sql(hours: str) -> str:
    return f"coalesce({hours} IS NOT NULL AND NOT isnan({hours}) AND {hours} > 0, false)"


def is_loss_range_valid_sql(lower: str, upper: str) -> str:
    return f"coalesce({lower} <= {upper}, false)"


def is_ransom_paid_gt_demanded_sql(paid: str, demanded: str) -> str:
    return f"coalesce({paid} > {demanded}, false)"


def pct_change_sql(base: str, later: str, scale: int = 6) -> str:
    """``(later - base) / base`` rounded half away from zero; NULL on a 0 or NULL base."""
    return f"round(try_divide({later} - {base}, nullif({base}, 0D)), {scale})"


def _expr(sql_rule, *names: str) -> Column:
    return F.expr(sql_rule(*[ref(n) for n in names]))


def revenue_band(revenue: str) -> Column:
    return _expr(revenue_band_sql, revenue)


def employee_size_band(employees: str) -> Column:
    return _expr(employee_size_band_sql, employees)


def loss_severity_band(total_loss: str) -> Column:
    return _expr(loss_severity_band_sql, total_loss)


def record_breach_band(records: str) -> Column:
    return _expr(record_breach_band_sql, records)


def severity_band(total_loss: str, records: str, hours: str) -> Column:
    return _expr(severity_band_sql, total_loss, records, hours)


def is_ransom_case(demanded: str, paid: str) -> Column:
    """Either ransom amount is known, 0 included."""
    return _expr(is_ransom_case_sql, demanded, paid)


def is_data_breach(records: str) -> Column:
    """A record count is known, 0 included."""
    return _expr(is_data_breach_sql, records)


def is_operational_disruption(hours: str) -> Column:
    """Downtime is known, not NaN and above 0."""
    return _expr(is_operational_disruption_sql, hours)


def is_loss_range_valid(lower: str, upper: str) -> Column:
    """Both bounds known and ``lower <= upper``; never NULL."""
    return _expr(is_loss_range_valid_sql, lower, upper)


def is_ransom_paid_gt_demanded(paid: str, demanded: str) -> Column:
    """Both amounts known and ``paid > demanded``; never NULL."""
    return _expr(is_ransom_paid_gt_demanded_sql, paid, demanded)


def pct_change(base: str, later: str, scale: int = 6) -> Column:
    return F.expr(pct_change_sql(ref(base), ref(later), scale))
