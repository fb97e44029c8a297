"""Strict parsers for ids, booleans and page URIs. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    trim,
    try_url_decode,
    when,
)

ANONYMOUS_ID = 0

# Path prefix between the host and the title in a page URI.
TITLE_PREFIX = "/wiki/"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def default_user_id(user_id: Column | str) -> Column:
    """Replace null user ids (anonymous users) with ``ANONYMOUS_ID``."""
    return coalesce(user_id, lit(ANONYMOUS_ID).cast("bigint"))


def parse_requested_id(text: Column) -> Column:
    """Parse an id from a request: 1 to 18 digits, with optional minus sign and space padding."""
    return when(text.rlike(r"\A *-?[0-9]{1,18} *\z"), trim(text).try_cast("bigint"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer with no surrounding whitespace."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def parse_flag(text: Column) -> Column:
    """Parse the string ``True`` or ``False`` as a boolean."""
    return when(text == "True", True).when(text == "False", False)


def format_flag(flag: Column) -> Column:
    """Format a boolean as the string ``True`` or ``False``."""
    return when(flag, "True").when(~flag, "False")


def title_from_uri(uri: Column) -> Column:
    """Return the percent-decoded title from a page URI, or null if missing or not valid UTF-8."""
    prefix_pos = instr(uri, TITLE_PREFIX)
    # Escape plus signs, which URL decoding would otherwise turn into spaces.
    encoded = replace(substr(uri, prefix_pos + len(TITLE_PREFIX)), lit("+"), lit("%2B"))
    has_valid_escapes = ~encoded.rlike("%(?![0-9A-Fa-f]{2})")
    title = try_url_decode(encoded)
    # Decoding replaces invalid bytes with U+FFFD. Mask any U+FFFD in the input to tell them apart.
    masked = try_url_decode(
        regexp_replace(encoded, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    )
    is_utf8 = ~title.contains(_REPLACEMENT_CHAR) | ~masked.contains(_REPLACEMENT_CHAR)
    return when(is_utf8 & (prefix_pos > 0) & has_valid_escapes, title)
