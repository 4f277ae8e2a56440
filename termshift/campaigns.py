"""Operator-supplied campaign parameters, validated before any data is read."""

import re
from dataclasses import dataclass
from datetime import datetime

from termshift import defaults
from termshift.errors import InvalidCampaign
from termshift.functions.text import DAYS_PATTERN, ID_PATTERN


def _is_matching_int(value: object, pattern: str) -> bool:
    return isinstance(value, int) and re.fullmatch(pattern, str(value)) is not None


def validate_days(days: object) -> None:
    """Raise ``InvalidCampaign`` unless ``days`` is a non-zero integer of at most four digits."""
    if not _is_matching_int(days, DAYS_PATTERN):
        raise InvalidCampaign(
            f"days must be a whole number from -9999 to 9999 but 0, not {days!r}"
        )


@dataclass(frozen=True)
class Extension:
    """Campaign that extends every eligible service in the packages matching ``keyword``.

    Two optional cleanup steps run first. ``exclude_ids`` is a comma-separated list of package ids
    to exclude. Negative ``days`` moves renewal dates earlier, and ``None`` skips the shift so that
    only the cleanups run. Refunds are issued per service-invoice link, or once per invoice if
    ``refund_once`` is set.
    """

    keyword: str = defaults.KEYWORD
    exclude_ids: str = ""
    days: int | None = defaults.DAYS
    as_of: datetime = defaults.AS_OF
    fix_unpaid: bool = True
    fix_abnormal: bool = True
    refund_once: bool = False

    def __post_init__(self) -> None:
        if self.days is not None:
            validate_days(self.days)


@dataclass(frozen=True)
class Compensation:
    """Campaign that adds days to active services on servers ``sid_min`` to ``sid_max``.

    Services are selected by ``keyword``. ``as_of`` only timestamps the run in the history, because
    an outage affects a service regardless of its dates.
    """

    keyword: str = defaults.KEYWORD
    sid_min: int = defaults.SERVER_MIN
    sid_max: int = defaults.SERVER_MAX
    days: int = defaults.DAYS
    as_of: datetime = defaults.AS_OF

    def __post_init__(self) -> None:
        validate_days(self.days)
        bounds = (self.sid_min, self.sid_max)
        if not all(_is_matching_int(bound, ID_PATTERN) for bound in bounds):
            raise InvalidCampaign(
                f"a server range needs two whole numbers from 0, not {bounds!r}"
            )
        if self.sid_min > self.sid_max:
            raise InvalidCampaign(
                f"the server range {self.sid_min} to {self.sid_max} is reversed"
            )
