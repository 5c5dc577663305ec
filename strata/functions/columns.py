"""Column expressions shared by the tables and reports.

Every function returns a native `Column`, so it stays inside whole-stage code generation;
none of them evaluates Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


# --- casts -----------------------------------------------------------------------------

def lenient_cast(col: str | Column, type_name: str) -> Column:
    """Cast that yields NULL for values that do not fit (bad text, overflow), in any ANSI mode."""
    return _c(col).try_cast(type_name)


def nested_to_text(col: str | Column) -> Column:
    """An array or struct rendered in Spark's display form, e.g. `[{x, null, 1.5}]`."""
    return _c(col).cast("string")


def money(col: str | Column) -> Column:
    """Money as the 32-bit float the Silver tables publish."""
    return _c(col).try_cast("float")


# --- time --------------------------------------------------------------------------------

def epoch_ms(col: str | Column) -> Column:
    """Epoch milliseconds held as text or number, as a long; NULL when not a whole number."""
    return _c(col).try_cast("bigint")


def _two(col: Column) -> Column:
    return F.lpad(col.cast("string"), 2, "0")


def epoch_ms_to_utc_day(ms: str | Column) -> Column:
    """The UTC calendar day of an epoch-millisecond instant, as a date.

    Computed by arithmetic, so it does not depend on the session time zone.
    """
    ms = _c(ms)
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def epoch_ms_to_utc_text(ms: str | Column) -> Column:
    """`yyyy-MM-dd HH:mm:ss[.fff]` in UTC, trailing zeros of the fraction trimmed.

    1700000000120 gives `2023-11-14 22:13:20.12`; a whole second has no fraction.
    """
    ms = _c(ms)
    of_day = F.pmod(ms, F.lit(MS_PER_DAY))
    hh = F.floor(of_day / F.lit(MS_PER_HOUR))
    mi = F.floor(F.pmod(of_day, F.lit(MS_PER_HOUR)) / F.lit(60_000))
    ss = F.floor(F.pmod(of_day, F.lit(60_000)) / F.lit(1000))
    frac = F.pmod(ms, F.lit(1000))
    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 3, "0"), "0+$", "")))
    text = F.concat(epoch_ms_to_utc_day(ms).cast("string"), F.lit(" "),
                    _two(hh), F.lit(":"), _two(mi), F.lit(":"), _two(ss), frac_text)
    return F.when(ms.isNull(), F.lit(None).cast("string")).otherwise(text)


def iso_week_monday(day: str | Column) -> Column:
    """Monday of the ISO week holding a date."""
    day = _c(day)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + F.lit(5), F.lit(7)).cast("int"))


def text_day(col: str | Column) -> Column:
    """The `yyyy-MM-dd` day of an ISO date or date-time text, as a date (NULL if not a date)."""
    return F.try_to_date(F.substring(_c(col), 1, 10), "yyyy-MM-dd")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from `earlier` to `later` (negative when `later` comes first)."""
    return F.datediff(later, earlier)


# --- conditionals and arrays -----------------------------------------------------------------

def flag_label(flag: str | Column, yes: str, no: str) -> Column:
    """`yes` when the flag is true; `no` when it is false or NULL."""
    return F.when(_c(flag), F.lit(yes)).otherwise(F.lit(no))


def value_if(flag: str | Column, value: str | Column) -> Column:
    """The value when the flag is true, else NULL."""
    return F.when(_c(flag), _c(value))


def default_value(col: str | Column, default) -> Column:
    """Replace NULL with a constant."""
    return F.coalesce(_c(col), F.lit(default))


def composite_key(sep: str, *cols: str | Column) -> Column:
    """Parts joined with a separator, NULL parts skipped."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def has_elements(array: str | Column) -> Column:
    """True when the array has an element; false (never NULL) when it is empty or NULL."""
    return F.coalesce(F.size(_c(array)) > 0, F.lit(False))


def array_first(array: str | Column) -> Column:
    """First element; NULL when the array is NULL or empty."""
    return F.try_element_at(_c(array), F.lit(1))


def array_last(array: str | Column) -> Column:
    """Last element; NULL when the array is NULL or empty."""
    return F.try_element_at(_c(array), F.lit(-1))


def array_last_field(array: str | Column, field: str) -> Column:
    """One field of the last struct of an array; NULL when the array is NULL or empty."""
    return array_last(array).getField(field)


def net_amount(a: str | Column, b: str | Column) -> Column:
    """Difference of two measures."""
    return _c(a) - _c(b)


# --- text normalisation ---------------------------------------------------------------------

def digits_only(col: str | Column) -> Column:
    """Keep digits only; an empty result is NULL."""
    out = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def clean_email(col: str | Column) -> Column:
    """Trimmed and lower-cased; an empty result is NULL."""
    out = F.lower(F.trim(_c(col)))
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def squeeze_spaces(col: str | Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(_c(col), r"\s+", " "))


def _accent_table() -> tuple[str, str]:
    """Precomposed Latin letters and their base letters, by Unicode decomposition."""
    src, dst = [], []
    for code in [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)]:
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _BASES = _accent_table()


def strip_accents(col: str | Column) -> Column:
    """Remove accents: precomposed letters map to their base, stray combining marks drop."""
    out = F.translate(_c(col), _ACCENTED, _BASES)
    return F.regexp_replace(out, "[\\x{0300}-\\x{036F}]", "")


def normal_city(col: str | Column) -> Column:
    """City name without accents, upper-cased, trimmed, inner white space collapsed."""
    return squeeze_spaces(F.upper(strip_accents(_c(col))))


def normal_description(col: str | Column) -> Column:
    """Lower-cased, trimmed, one space between words, every digit replaced by '#'."""
    return F.regexp_replace(squeeze_spaces(F.lower(_c(col))), "[0-9]", "#")
