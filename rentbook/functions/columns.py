"""Column builders: null-safe predicates, month arithmetic and safe ratios.

All are plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def is_true(col) -> Column:
    """True only for a true value (NULL counts as false)."""
    return F.coalesce(c(col), F.lit(False))


def not_true(col) -> Column:
    """NULL or false."""
    return ~F.coalesce(c(col), F.lit(False))


def is_false(col) -> Column:
    """Exactly false (NULL excluded)."""
    return F.coalesce(c(col) == F.lit(False), F.lit(False))


def norm(col) -> Column:
    """Trimmed, lower-cased text."""
    return F.lower(F.trim(c(col)))


def is_won(stage="stage") -> Column:
    """Stage, trimmed and case-folded, is 'closed won'."""
    return F.coalesce(norm(stage) == "closed won", F.lit(False))


def is_delivery(product="product") -> Column:
    """Product NULL or exactly 'Delivery'."""
    return c(product).isNull() | (c(product) == "Delivery")


def blank(col) -> Column:
    """NULL or empty after trimming."""
    return c(col).isNull() | (F.trim(c(col)) == "")


def month_end(col) -> Column:
    return F.last_day(c(col))


def month_start(col) -> Column:
    return F.trunc(c(col), "MM")


def prev_month_end(col) -> Column:
    """Last day of the previous calendar month."""
    return F.last_day(F.add_months(F.trunc(c(col), "MM"), -1))


def ratio(num, den) -> Column:
    """num / den as double; NULL when den is NULL or 0."""
    d = c(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        c(num).cast("double") / d)


def zero_if_null(col) -> Column:
    return F.coalesce(c(col), F.lit(0))


def contains_any(col, keywords) -> Column:
    """Text contains any keyword, ignoring case; NULL text is false."""
    low = F.lower(c(col))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | F.coalesce(low.contains(k.lower()), F.lit(False))
    return cond


def whole_months(d1, d2) -> Column:
    """Complete months from d1 to d2: year and month difference, less one when
    d2's day of month is before d1's."""
    a, b = c(d1), c(d2)
    base = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
    return base - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)


def label_total(grain: str, label: str) -> Column:
    """Grain value, or the total label on a grouping-set total row."""
    return F.when(F.grouping(grain) == 1, F.lit(label)).otherwise(F.col(grain))


def term_bucket(term="term_months") -> Column:
    """Contract-length bucket of a term in months; NULL term has none."""
    t = c(term)
    return (F.when(t.isNull(), F.lit(None))
            .when(t <= 6, "lte_6m").when(t <= 12, "7_12m").when(t <= 18, "13_18m")
            .when(t <= 24, "19_24m").when(t <= 36, "25_36m").otherwise("gt_36m"))


# Term buckets in report order.
TERM_BUCKETS = ("lte_6m", "7_12m", "13_18m", "19_24m", "25_36m", "gt_36m")

# Customer segments: stored account_type label and the column suffix used in reports.
SEGMENTS = (("Start-ups", "startups"), ("Independent", "independents"),
            ("Growth", "growth"), ("Enterprise", "enterprise"))
