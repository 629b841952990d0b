"""Parsing of the date and time texts found in payloads and API bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DASHED = r"^\d{4}-\d{2}-\d{2}$"
_COMPACT = r"^\d{8}$"
_TIME = r"([01]\d|2[0-3])(:?[0-5]\d(:?[0-5]\d([.,]\d{1,9})?)?)?"
_ISO = r"^(\d{4}-\d{2}-\d{2}|\d{8})([T ]" + _TIME + r")?(Z|[+-]\d{2}(:?\d{2})?)?$"
# A naive or zoned ISO-8601 timestamp as the envelope writes it.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}([.,]\d{1,9})?)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"


def _try_to_date(text: Column, fmt: str) -> Column:
    return F.call_function("try_to_date", text, F.lit(fmt))


def parse_law_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` or ``yyyyMMdd`` text as a real calendar date, else null."""
    s = text.cast("string")
    return (F.when(s.rlike(_DASHED), _try_to_date(s, "yyyy-MM-dd"))
            .when(s.rlike(_COMPACT), _try_to_date(s, "yyyyMMdd")))


def is_iso_datetime(text: Column) -> Column:
    """True when ``text`` is an ISO date (dashed or compact, a real day), optionally
    followed by ``T`` or a space and a time, and an optional ``Z`` or offset."""
    s = text.cast("string")
    day = F.regexp_extract(s, r"^(\d{4}-\d{2}-\d{2}|\d{8})", 1)
    return F.coalesce(s.rlike(_ISO) & parse_law_date(day).isNotNull(), F.lit(False))


def parse_iso_timestamp(text: Column) -> Column:
    """An ISO timestamp text read as UTC when naive; null when it does not parse."""
    s = text.cast("string")
    return F.when(s.rlike(_ISO_TS), F.call_function("try_to_timestamp", F.regexp_replace(s, ",", ".")))
