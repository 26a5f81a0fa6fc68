"""Column expressions that type and clean raw order fields.

Every function maps Column -> Column and uses only built-in Spark
expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiffin.schema import DATE_FORMATS, MISSING_TOKENS

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def is_missing(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """True where a raw value is null or exactly one of the missing tokens."""
    return c.isNull() | c.isin(list(tokens))


def missing_to_empty(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Raw text with missing values replaced by the empty string."""
    return F.when(is_missing(c, tokens), F.lit("")).otherwise(c)


def is_decimal(c: Column) -> Column:
    """True where text is a decimal number, whatever its size. A cast to double
    would also accept a type suffix, as in 350d."""
    return c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def truncated_int(c: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """Reads raw text as a decimal and truncates it toward zero.

    Missing, unreadable, non-finite or out-of-range values give null.
    """
    d = c.try_cast("double")
    ok = (~is_missing(c, tokens)) & is_decimal(c) & d.isNotNull() & ~F.isnan(d) & (d > _INT_MIN - 1) & (d < _INT_MAX + 1)
    return F.when(ok, d.cast("int"))


def one_element_array(c: Column) -> Column:
    """Wraps a text value into the one-element array the raw table stores."""
    return F.array(c)


def trim_spaces(c: Column) -> Column:
    """Strips outer space characters only; tabs and other white space stay."""
    return F.trim(c)


def _shape(pattern: str) -> str:
    """A loose regular expression that every text a date-time pattern can
    read matches: each run of pattern letters becomes 'digits' (with an
    optional sign) or, for month names, 'any text'; literals stay, and outer
    white space is allowed."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        j = i
        while j < len(pattern) and pattern[j] == ch:
            j += 1
        if ch.isalpha():
            out.append(".+" if ch == "M" and j - i >= 3 else r"[+-]?\p{Nd}+")
        else:
            out.append(r"\s+" if ch == " " else "\\" + ch)
        i = j
    return r"^\s*" + "".join(out) + r"\s*$"


def _guarded(c: Column, pattern: str, parse) -> Column:
    """Parses only texts of the pattern's shape.

    A failed parse is costly (the parser raises and recovers per row), so
    texts that cannot match are skipped up front; the shape test is looser
    than the parser, so it never turns a readable text into null.
    """
    return F.when(c.rlike(_shape(pattern)), parse(c, pattern))


def parse_date(c: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """The first format that reads the whole text as a valid date, else null."""
    return F.coalesce(*[_guarded(c, f, F.try_to_date) for f in formats])


def parse_time(c: Column) -> Column:
    """Dots become colons; the text is read as H:m:s and written HH:mm:ss.

    Hours above 23, minutes or seconds above 59, and texts without seconds
    give null.
    """
    text = F.translate(c, ".", ":")
    parsed = _guarded(text, "H:m:s", lambda t, f: F.try_to_timestamp(t, F.lit(f)))
    return F.date_format(parsed, "HH:mm:ss")


def clean_items(c: Column) -> Column:
    """Turns the raw item text into a list of cleaned dish names.

    Splits on ':', lower-cases, trims outer spaces, then keeps only ASCII
    letters and spaces; empty names are dropped, order and repeats kept.
    Trimming happens before characters are deleted, so 'Fries 2' keeps a
    trailing space.
    """
    parts = F.split(F.coalesce(c, F.lit("")), ":")
    cleaned = F.transform(parts, lambda x: F.regexp_replace(F.trim(F.lower(x)), "[^a-zA-Z ]", ""))
    return F.filter(cleaned, lambda x: x != "")


def normalize_mode(c: Column) -> Column:
    """Trims, upper-cases the first character and lower-cases the rest."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def normalize_status(c: Column) -> Column:
    """Maps the four statuses to their canonical spelling, ignoring case and
    outer spaces; any other value passes through untouched."""
    k = F.trim(F.lower(c))
    return (
        F.when(k == "delivered", F.lit("Delivered"))
        .when(k == "cancelled", F.lit("Cancelled"))
        .when(k == "not delivered", F.lit("Not delivered"))
        .when(k == "on hold", F.lit("On Hold"))
        .otherwise(c)
    )


def clamp_rating(c: Column, lo: int = 1, hi: int = 5) -> Column:
    """Clamps into [lo, hi]; null stays null."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def in_domain(c: Column, values: Iterable[str]) -> Column:
    """True where the value is one of a closed list (null is outside)."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


# White space of any kind: ASCII white space, Unicode separators (such as
# the non-breaking space) and the information separators.
ANY_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def collapse_spaces(c: Column) -> Column:
    """Lower-cases, reduces runs of any white space to one space and strips
    outer white space of any kind."""
    return strip_any_space(F.regexp_replace(F.lower(c), ANY_SPACE + "+", " "))


def strip_any_space(c: Column) -> Column:
    """Removes leading and trailing white space of any kind."""
    return F.regexp_replace(c, f"^{ANY_SPACE}+|{ANY_SPACE}+$", "")
