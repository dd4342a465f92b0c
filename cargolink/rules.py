"""Configurable business rules for the reconciliation."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column

from cargolink.functions.quantities import barrels_per_tonne

# Values in the site and ship reference tables that the rules match on.
LIGHTERING_ZONE = "Lightering Zone"
IN_SERVICE = "In Service"
INLAND_TANKER = "Inland tanker"
LPG_SHIP_PATTERN = "%lpg%"
LPG_COMMODITY = "P"
CRUDE_REPORT_CLASS = "CRUDE"


@dataclass(frozen=True)
class Rules:
    """Settings shared by all jobs.

    Attributes:
        home_country: The exporting country, as written in ``ports``.
        watched_zones: Lightering zones where a call counts only if an encounter confirms it.
        encounter_margin: How long before or after a call an encounter may begin.
        tanker_filing_types: Customs type codes of ships that carry liquid cargo.
        crude_formula: Converts API gravity to barrels per tonne.
        strict_loading: Whether a loading call requires draught to increase, not just not decrease.
        departure_band_days: Exclusive limit on the days between a bill's date and its departure.
        berth_grade_prefix: Prefix of the grades that are never discharged by lightering.
        cascade_commodities: The commodity classes that the place cascade matches.
        city_days: Maximum gap in days for a departure in the declared city.
        port_days: Maximum gap in days for a departure at the declared customs port.
        state_days: Maximum gap in days for a departure elsewhere in that port's state.
        plausible_years: Bills dated more than this many years from the run time are quarantined.
        repeat_quarantine: Whether a row is quarantined again by every run that processes it.
    """

    home_country: str = "UNITED STATES"
    watched_zones: tuple[int, ...] = (104142, 105016)
    encounter_margin: timedelta = timedelta(hours=1)
    tanker_filing_types: tuple[str, ...] = ("111", "112", "140", "150", "210", "229")
    crude_formula: Callable[[Column], Column] = barrels_per_tonne
    strict_loading: bool = False
    departure_band_days: int = 4
    berth_grade_prefix: str = "PC"
    cascade_commodities: tuple[str, ...] = ("D", "F", "G")
    city_days: int = 14
    port_days: int = 14
    state_days: int = 7
    plausible_years: int = 5
    repeat_quarantine: bool = True


DEFAULT_RULES = Rules()
