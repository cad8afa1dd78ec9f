"""The reaction-function study's variable specification.

Column roles and filter thresholds of the analysis table, as data: jobs
take them as arguments, and these are the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Panel column -> analysis column.
ANALYSIS_RENAMES = {
    "obs_agg": "policy_intensity",
    "obs_bin": "policy_binary",
    "credit_gap_trend_hp_filter": "CRG",
    "total_credit_private_non_financial_sector_all_sector": "CRNF",
    "debt_service_ratio_private_non_financial_sector": "DSR",
    "residential_property_price_yoy_changes_pct": "RPP",
    "commercial_property_price_average_index": "CPP",
    "effective_exchange_rate_real": "REER",
    "central_bank_policy_rate_quarterly_max": "CBPOL",
    "year_quarter": "period",
    "classification": "income_level",
    "mapp_tool": "policy_tool",
    "advanced": "advanced_economy",
    "emerging": "emerging_economy",
}

DEPENDENT = ["policy_intensity", "policy_binary"]
# Indicator order matters: collinearity pruning keeps the earlier of a pair.
INDICATORS = ["CRG", "CRNF", "DSR", "RPP", "CPP", "REER", "CBPOL"]
CONTROLS = [
    "country_code",
    "period",
    "country_name",
    "income_level",
    "region",
    "eu_member",
    "g20_member",
    "policy_tool",
    "advanced_economy",
    "emerging_economy",
]


@dataclass(frozen=True)
class AnalysisSpec:
    """Roles and thresholds that shape the analysis table and the models."""

    sheet: str = "tightening_sheet"
    renames: dict = field(default_factory=lambda: dict(ANALYSIS_RENAMES))
    dependent: tuple = tuple(DEPENDENT)
    indicators: tuple = tuple(INDICATORS)
    controls: tuple = tuple(CONTROLS)
    start_period: str | None = "1990-Q1"
    end_period: str | None = "2023-Q4"
    min_rows_per_area: int = 8
    max_missing_ratio: float = 0.3
    area: str = "country_code"
    period: str = "period"
    binary_target: str = "policy_binary"
    count_target: str = "policy_intensity"
    correlation_threshold: float = 0.8

    @property
    def columns(self) -> list[str]:
        return [*self.dependent, *self.indicators, *self.controls]
