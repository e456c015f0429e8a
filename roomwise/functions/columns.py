"""Column expressions for IDs, names, statuses, times and exact rounding.

All are compositions of Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomwise.model import OCCUPYING, STATUSES

# Accented Latin letters (those that decompose into a plain letter and marks) and the
# plain letters they fold to, at the same positions in both strings.
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x1F00)) if "A" <= unicodedata.normalize("NFD", c)[0] <= "z")
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space, tabs included (Spark's trim keeps tabs)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def name_key(c: Column | str) -> Column:
    """Matching key that ignores case, accents and trailing white space."""
    return F.lower(F.translate(F.regexp_replace(_col(c), r"\p{M}+|\s+$", ""), ACCENTED, PLAIN))


def digits(c: Column | str) -> Column:
    """Only the digits of a text."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def clean_id(c: Column | str) -> Column:
    """Typed national ID with every non-digit deleted; null unless 7 or 8 digits remain."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(F.length(digits).between(7, 8), digits)


def valid_person_id(c: Column | str) -> Column:
    return clean_id(c).isNotNull()


def clean_id_list(text: Column | str) -> tuple[Column, Column]:
    """Parse comma-separated typed IDs.

    Returns ``(members, reason)``: members are the cleaned IDs in list order with
    repeats kept when every non-blank token is valid and at least one remains;
    otherwise members is null and reason is ``invalid_member`` or ``empty_list``.

    Written with whole-string regular expressions so it compiles to generated code:
    deleting all white space leaves the same digits as trimming each token, and a
    blank token becomes empty. A token is invalid when it has no digit at all or
    when its digits are not 7 or 8 long.
    """
    text = _col(text)
    packed = F.regexp_replace(text, r"\s", "")
    junk = packed.rlike(r"(^|,)[^0-9,]+(,|$)")
    digits = F.regexp_replace(packed, "[^0-9,]", "")
    wrong_length = digits.rlike(r"(^|,)([0-9]{1,6}|[0-9]{9,})(,|$)")
    cleaned = F.array_remove(F.split(digits, ","), "")
    reason = (
        F.when(text.isNull(), F.lit("empty_list"))
        .when(junk | wrong_length, F.lit("invalid_member"))
        .when(~digits.rlike("[0-9]"), F.lit("empty_list"))
    )
    members = F.when(reason.isNull(), cleaned)
    return members, reason


def status_or_active(c: Column | str) -> Column:
    """Stored status with null read as the default, active."""
    return F.coalesce(_col(c), F.lit("active"))


def occupying(c: Column | str) -> Column:
    """True for statuses that hold the room: active (or null), completed, no_show."""
    return status_or_active(c).isin(*OCCUPYING)


def _normalized(c: Column) -> Column:
    v = F.lower(trim_ws(c))
    return F.when(v.isin(*STATUSES), v)


def status_for_create(c: Column | str) -> Column:
    """Status of a new booking: null or empty means active; else trimmed, lower-cased enum."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit("active")).otherwise(_normalized(c))


def status_for_change(c: Column | str) -> Column:
    """Status of a change request: like creation, but null and empty are invalid."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).otherwise(_normalized(c))


_TIME_RE = r"^\s*(\d{1,9})\s*:\s*(\d{1,9})\s*:\s*(\d{1,9})\s*$"


def parse_seconds(c: Column | str) -> Column:
    """Seconds since midnight of an ``h:m:s`` text; null when malformed or m, s outside 0-59."""
    c = _col(c)
    ok = c.rlike(_TIME_RE)
    # try_cast: shared subexpressions may be evaluated before the guard below.
    h = F.regexp_extract(c, _TIME_RE, 1).try_cast("long")
    m = F.regexp_extract(c, _TIME_RE, 2).try_cast("long")
    s = F.regexp_extract(c, _TIME_RE, 3).try_cast("long")
    secs = h * 3600 + m * 60 + s
    return F.when(ok & (m <= 59) & (s <= 59) & (secs <= 2**31 - 1), secs.try_cast("int"))


def seconds_to_hhmmss(c: Column | str) -> Column:
    c = _col(c)
    return F.format_string(
        "%02d:%02d:%02d", (c / 3600).cast("int"), ((c % 3600) / 60).cast("int"), c % 60
    )


def seconds_to_hhmm(c: Column | str) -> Column:
    c = _col(c)
    return F.format_string("%02d:%02d", (c / 3600).cast("int"), ((c % 3600) / 60).cast("int"))


def half_up(num: Column, den: Column, factor: int = 100, decimals: int = 2) -> Column:
    """``factor * num / den`` rounded half-up to ``decimals`` places, from exact integers.

    Null when ``den`` is zero or null. Integer arithmetic avoids the double
    rounding of ``round`` and keeps results identical to SQL engines.
    """
    scale = 10**decimals
    num = num.cast("long")
    den = den.cast("long")
    top = num * (2 * factor * scale) + den
    bottom = den * 2
    quotient = (top - F.pmod(top, bottom)) / bottom
    return F.when(den > 0, (quotient / scale).cast("double"))


def iso_week(day: Column | str) -> Column:
    """Monday of the ISO week holding ``day``; weeks crossing New Year stay whole."""
    return F.trunc(_col(day), "week")


def in_range(day: Column | str, date_from=None, date_to=None) -> Column:
    """Inclusive optional range on a date column."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (_col(day) >= F.lit(_as_date(date_from)))
    if date_to is not None:
        cond = cond & (_col(day) <= F.lit(_as_date(date_to)))
    return cond


def _as_date(v) -> dt.date:
    if isinstance(v, dt.datetime):
        return v.date()
    if isinstance(v, dt.date):
        return v
    return dt.date.fromisoformat(str(v))
