"""Business and model parameters that determine job results."""

from dataclasses import dataclass
from datetime import date

from hearthline.functions.dates import shift_month


@dataclass(frozen=True)
class Settings:
    """Focus area, quality thresholds and reporting dates. String comparisons are always exact."""

    # Focus area. Metro names in zip downloads list all their towns, so they are matched by prefix;
    # metro downloads use a short name and include an extra row for the nation.
    focus_state: str = "KV"
    focus_metro_prefix: str = "Kelvarra"
    focus_market: str = "Kelvarra, KV"
    nation_market: str = "Whole Nation"
    headline_county: str = "Dunmarrow County"
    selected_county_label: str = "Dunmarrow"

    # Data quality.
    value_floor: float = 10_000.0
    swing_limit: float = 0.6
    median_tolerance: float = 0.01
    spot_months: tuple[date, ...] = (
        date(2010, 6, 30),
        date(2020, 6, 30),
        date(2026, 6, 30),
    )
    frozen_months: int = 4
    # The models correct a spike or dip larger than this if the next value reverts.
    slip_limit: float = 0.1
    clip_deviations: float = 4.0

    # Comparisons.
    peer_metros: int = 50
    top_movers: int = 5
    price_tiers: int = 5
    boom_base_month: date = date(2012, 1, 31)
    boom_low_band: float = 150_000.0
    boom_high_band: float = 300_000.0

    # Extracts for all states are gzipped if the download's cell count (zips x months) exceeds this.
    max_plain_extract_cells: int = 10_000_000

    # Release feed.
    batches: int = 3
    late_after_hours: int = 24
    as_of_dates: tuple[date, ...] = (
        date(2026, 10, 1),
        date(2027, 1, 1),
        date(2027, 4, 1),
        date(2027, 7, 1),
    )

    # Models.
    profile_end_month: date = date(2026, 7, 31)
    profile_years: int = 10
    profile_rate_limit: float = 0.6
    similar_zips: int = 5
    # Nearest-neighbor search: zips per bucket and number of partitionings. Higher is more accurate.
    similar_box_zips: int = 5000
    similar_cuttings: int = 10
    market_types: int = 6
    forecast_origin: date = date(2025, 7, 31)
    # Cap on the forecast log change, in case the model had very little training data.
    forecast_limit: float = 0.5
    risk_origin: date = date(2025, 6, 30)
    regime_turn: float = 0.02
    crash_depth: float = 0.10

    def __post_init__(self) -> None:
        origins = (self.forecast_origin, self.risk_origin)
        for month in (
            *self.spot_months,
            self.boom_base_month,
            self.profile_end_month,
            *origins,
        ):
            if month != shift_month(month, 0):
                raise ValueError(f"write the month of {month} as its last day")
        if self.batches < 1:
            raise ValueError("there must be at least one batch")


DEFAULTS = Settings()
