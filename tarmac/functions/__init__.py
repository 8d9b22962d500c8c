"""Column expressions used by every job: text, times, delays, tariffs, flags."""

from tarmac.functions.delays import (
    HANDLING_CODES,
    declared_minutes,
    early_minutes,
    flag_handling_code,
    handling_minutes,
    info_required,
    is_handling_code,
    net_delay,
    number,
    real_delay,
)
from tarmac.functions.flags import flag_at_least, flag_nonempty, flag_rate
from tarmac.functions.tariffs import (
    DAYTIME_SURCHARGE,
    STANDARD_SCHEMES,
    TIERED_SURCHARGE,
    TURN_RATE,
    Tier,
    daytime_surcharge,
    in_daytime,
    load_schemes,
    tier_rate,
)
from tarmac.functions.text import (
    FLIGHT_TYPE_MAP,
    MISSING_TOKENS,
    TRANSPORT_MAP,
    code_key,
    missing_to_null,
    normalize_direction,
    normalize_flight_type,
    normalize_transport,
    strip_unicode,
)
from tarmac.functions.times import (
    actual_time,
    minutes_between,
    parse_timestamp,
    scheduled_time,
    seconds_between,
)

__all__ = [
    "DAYTIME_SURCHARGE", "FLIGHT_TYPE_MAP", "HANDLING_CODES", "MISSING_TOKENS",
    "STANDARD_SCHEMES", "TIERED_SURCHARGE", "TRANSPORT_MAP", "TURN_RATE", "Tier",
    "actual_time", "code_key", "daytime_surcharge", "declared_minutes", "early_minutes",
    "flag_at_least", "flag_handling_code", "flag_nonempty", "flag_rate", "handling_minutes",
    "in_daytime", "info_required", "is_handling_code", "load_schemes", "minutes_between",
    "missing_to_null", "net_delay", "normalize_direction", "normalize_flight_type",
    "normalize_transport", "number", "parse_timestamp", "real_delay", "scheduled_time",
    "seconds_between", "strip_unicode", "tier_rate",
]
