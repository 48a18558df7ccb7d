"""Fraud rule names, report labels and thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

PASSPORT = "passport"
CONTRACT = "contract"
CITY_HOP = "city_hop"
AMOUNT_PROBING = "amount_probing"

DOCUMENT_RULES = (PASSPORT, CONTRACT)
SEQUENCE_RULES = (CITY_HOP, AMOUNT_PROBING)
ALL_RULES = DOCUMENT_RULES + SEQUENCE_RULES

# Labels stored in the report's `event_type` column. They are part of the deduplication key, so they must not change.
EVENT_TYPES = {
    PASSPORT: "Совершение операции при просроченном или заблокированном паспорте",
    CONTRACT: "Совершение операции при недействующем договоре",
    CITY_HOP: "Совершение операций в разных городах в течение одного часа",
    AMOUNT_PROBING: "Попытка подбора суммы",
}


@dataclass(frozen=True)
class RuleSettings:
    """Configurable rule parameters. Limits are inclusive.

    Null passports never compare equal, so hits for clients without a passport are reported again on every run
    unless `match_null_passports` is set.
    """

    hop_limit: timedelta = timedelta(hours=1)
    probing_limit: timedelta = timedelta(minutes=20)
    probing_rejections: int = 3
    event_types: Mapping[str, str] = field(default_factory=EVENT_TYPES.copy)
    match_null_passports: bool = False


DEFAULT_SETTINGS = RuleSettings()
