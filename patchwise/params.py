"""Run parameters. "Now" is always explicit so that every job is reproducible."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

MISSION_IMPACTS = ("low", "medium", "high")
EXPOSURES = ("yes", "no")

# Monthly patch budgets scored by the backtest.
DEFAULT_BUDGETS = (100, 250, 500, 1000, 2500, 5000, 10000, 25000, 50000)
# Budgets shown as columns of the coverage matrix.
HEADLINE_BUDGETS = (100, 500, 1000, 5000, 10000)


@dataclass(frozen=True)
class Params:
    now: dt.datetime = dt.datetime(2026, 10, 15, 12, 0, 0)
    mission_impact: str = "medium"
    publicly_exposed: str = "yes"
    backtest_start: dt.date = dt.date(2022, 1, 1)
    backtest_window_days: int = 30
    backtest_split: dt.date = dt.date(2025, 1, 1)
    budgets: tuple[int, ...] = DEFAULT_BUDGETS
    headline_budgets: tuple[int, ...] = HEADLINE_BUDGETS
    period_budget: int = 1000
    year_budget: int = 1000
    epss_min_rows: int = 1
    epss_keep_days: int = 35
    kev_min_ratio: float = 0.95
    nvd_full_after_days: int = 90
    force_full_sync: bool = False
    cvss_sources_first_year: int = 2018
    max_requirement_files: int = 50
    top_n: int = 20
    #: Only records, scores and catalogs that landed before this time count (None: all).
    landed_before: dt.datetime | None = None
    #: Folder of a lasting ingest store; only new data is then ingested. Without it, all landed data is.
    store: str | None = None
    #: The ranking is compared with the one of this time.
    changes_since: dt.datetime = dt.datetime(2026, 10, 8)
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    def validate(self) -> "Params":
        """Refuse decision parameters outside their sets before any job runs."""
        if self.mission_impact not in MISSION_IMPACTS:
            raise ValueError(f"mission_impact must be one of {MISSION_IMPACTS}, got {self.mission_impact!r}")
        if self.publicly_exposed not in EXPOSURES:
            raise ValueError(f"publicly_exposed must be one of {EXPOSURES}, got {self.publicly_exposed!r}")
        return self
