"""Run parameters shared by every job.

The jobs never read the wall clock: ``as_of`` stands for "today", so a run can
be replayed for any date and gives the same answer.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Config:
    # "Today" for closed/current/future month rules.
    as_of: date = date(2026, 11, 15)
    # Month-end range of the monthly grids (both ends included).
    spine_start: date = date(2020, 1, 31)
    spine_end: date = date(2026, 12, 31)
    # Label of the all-markets row added to per-market outputs.
    total_label: str = "TOTAL"
    # Team size comes from the recognized feed before this date, from the roster after.
    roster_cutover: date = date(2025, 1, 1)
    # Own wins on or after this date decide a rep's product segment.
    segment_since: date = date(2024, 1, 1)
    # Month range of the ramped-headcount grid.
    ramp_start: date = date(2024, 1, 31)
    ramp_end: date = date(2026, 6, 30)
    # Lead-source keywords that mark a deal as inbound (matched case-insensitively).
    inbound_keywords: tuple[str, ...] = ("inbound", "event", "inquiry")
    # Longest plausible contract term for weighted durations (country / site grain).
    max_term_country: int = 120
    max_term_facility: int = 240
    # Contract months are clipped to this many in the rep table.
    rep_term_clip: int = 120
    # Flat-line check: this many equal newest non-zero closed values flag a series.
    flatline_points: int = 6
    # Drift tolerances by metric kind.
    drift_rate_tol: float = 0.003
    drift_money_abs: float = 1000.0
    drift_money_rel: float = 0.01
    drift_count_tol: float = 0.5
    # Implied bases below this are treated as invalid feed rates at site grain.
    min_implied_base: float = 1000.0
    # Rows above which a dimension is not broadcast by hint.
    broadcast_max_rows: int = 2_000_000
    # Label of the all-markets region in a rebuilt recognized feed.
    region_label: str = "All markets"
    # Recognized revenue arrives this many months late (the current month included).
    feed_lag_months: int = 2
    # Sites that the recognized feed lists under another name: (name in the feed, own name).
    site_names: tuple[tuple[str, str], ...] = ()
    # Market jobs over priced deals report per site (its id as text) instead of per market.
    by_site: bool = False
    # Independent table builds (bridge families) submitted as concurrent Spark jobs.
    parallel_jobs: int = 8
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def current_month_start(self) -> date:
        return self.as_of.replace(day=1)

    @property
    def current_month_end(self) -> date:
        nxt = date(self.as_of.year + (self.as_of.month == 12), self.as_of.month % 12 + 1, 1)
        return date.fromordinal(nxt.toordinal() - 1)


DEFAULT = Config()
