"""Entry point argument validation. Invalid values raise ``ValueError`` before any work starts."""

import re
from datetime import datetime, timezone

from pagetide.functions.times import LABEL_PATTERN

Time = datetime | str


def require_id(value: int | str) -> int:
    """Validate ``value`` and return it as a 64-bit integer."""
    if isinstance(value, str) and re.fullmatch(" *-?[0-9]+ *", value):
        value = int(value)
    if (
        isinstance(value, bool)
        or not isinstance(value, int)
        or not -(2**63) <= value < 2**63
    ):
        raise ValueError(f"an id must be a 64-bit integer, not {value!r}")
    return value


def require_time(value: Time) -> datetime:
    """Convert ``value`` to a UTC datetime. Strings and naive datetimes are assumed to be UTC."""
    if isinstance(value, str) and re.fullmatch(LABEL_PATTERN, value):
        value = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    if not isinstance(value, datetime):
        raise ValueError(f"a time must be written yyyy-MM-dd HH:mm:ss, not {value!r}")
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def require_hour(value: Time) -> datetime:
    """Validate ``value`` and truncate it to the start of its UTC hour."""
    return require_time(value).replace(minute=0, second=0, microsecond=0)


def require_positive(**values: float) -> None:
    """Validate that each size or limit, passed by parameter name, is positive."""
    for name, value in values.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, not {value!r}")
