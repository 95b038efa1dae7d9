"""Formatting and parsing expressions used when cleaning and presenting the tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlake.schemas import KNOWN_TYPES


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c) -> Column:
    """First character upper case, all others lower case: 'mary ann' -> 'Mary ann'.

    Unlike ``initcap`` only the very first character is raised.
    """
    c = _c(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def fold_case(c, upper: bool = False) -> Column:
    """Lower-case (or upper-case) the whole value."""
    return F.upper(_c(c)) if upper else F.lower(_c(c))


def street_address(apt, street) -> Column:
    """Apartment, ' ,' and street ('12 ,Main Street'); NULL if either part is NULL."""
    return F.concat(_c(apt), F.lit(" ,"), _c(street))


def format_phone7(c) -> Column:
    """First three digits, '-', the rest: 5550123 -> '555-0123'."""
    s = _c(c).cast("string")
    return F.concat(F.substring(s, 1, 3), F.lit("-"), F.substring(s, 4, 2147483647))


def format_phone10(c) -> Column:
    """'(' + digits 1-3 + ')' + digits 4-6 + '-' + the rest; no length check."""
    s = _c(c).cast("string")
    return F.concat(F.lit("("), F.substring(s, 1, 3), F.lit(")"), F.substring(s, 4, 3),
                    F.lit("-"), F.substring(s, 7, 2147483647))


def default_zip(c) -> Column:
    """A missing branch ZIP becomes 0; any other value is read as an integer."""
    return F.coalesce(_c(c).try_cast("int"), F.when(_c(c).isNull(), F.lit(0)))


def digits_to_int(c) -> Column:
    """The value as an integer when it is all ASCII digits ('02108' -> 2108), else NULL."""
    s = _c(c).cast("string")
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("int"))


def make_timeid(year, month, day) -> Column:
    """Year's digits, then month and day padded to two digits: (2018, 2, 4) -> '20180204'.

    No calendar check ('20180230' stays); NULL when any part is NULL. Padding
    never shortens a part (a month of 123 stays '123').
    """
    return F.concat(_c(year).cast("string"), zero_pad(month, 2), zero_pad(day, 2))


def parse_timestamp(c) -> Column:
    """ISO-8601 text with a UTC offset to an instant; NULL when unparsable ('N/A')."""
    return F.try_to_timestamp(_c(c))


def timeid_to_date(c) -> Column:
    """'yyyyMMdd' text to a date; NULL for NULL or an impossible date ('20180230')."""
    s = _c(c)
    return F.when(s.rlike(r"^[0-9]{8}\z"), F.try_to_date(s, "yyyyMMdd"))


def format_timeid(c) -> Column:
    """'20180204' -> '2018-02-04'; NULL when the text is not a calendar date."""
    return F.date_format(timeid_to_date(c), "yyyy-MM-dd")


def month_key(c) -> Column:
    """Year and month of a timeid: its first six characters ('201808')."""
    return F.substring(_c(c), 1, 6)


def timeid_parts(c) -> list:
    """year (characters 1-4), month (5-6) and month_key (all but the last two) of a timeid."""
    s = _c(c)
    return [F.substring(s, 1, 4).alias("year"), F.substring(s, 5, 2).alias("month"),
            F.substring(s, F.lit(1), F.length(s) - 2).alias("month_key")]


def title_case(c) -> Column:
    """Each run of letters gets its first letter upper case, the rest lower case.

    'o''neil 5th ave' -> 'O''Neil 5Th Ave', as Python's ``str.title``.
    """
    runs = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                              F.lower(F.substring(r, 2, 2147483647)))),
                        "")


def mask_ssn(c) -> Column:
    """'***-**-' and the last four digits, zero padded: 900000007 -> '***-**-0007'."""
    return F.concat(F.lit("***-**-"), F.lpad((_c(c) % 10000).cast("string"), 4, "0"))


def full_name(first, middle, last) -> Column:
    """Space-joined name with the middle name title-cased; NULL parts are skipped."""
    return F.concat_ws(" ", _c(first), title_case(middle), _c(last))


def zero_pad(c, width: int) -> Column:
    """Left-pad with zeros to ``width``; longer values are never shortened."""
    s = _c(c).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def locality_line(state, country, zip_code) -> Column:
    """'NY,United States - 02108'; NULL when any part is NULL."""
    return F.concat(_c(state), F.lit(","), _c(country), F.lit(" - "), zero_pad(zip_code, 5))


def demographic_label(*cols) -> Column:
    """Group keys joined by '_' ('0_Graduate_Male_low_Urban')."""
    return F.concat_ws("_", *[_c(c) for c in cols])


def norm_text(c) -> Column:
    """Trimmed and lower-cased, for comparisons that ignore case and surrounding space."""
    return F.lower(F.regexp_replace(_c(c), r"^\s+|\s+$", ""))


def is_blank(c) -> Column:
    """NULL, empty or only white space."""
    return _c(c).isNull() | _c(c).rlike(r"^\s*\z")


def canonical_type(c) -> Column:
    """The known transaction type a value names, ignoring case and surrounding space; else NULL."""
    key = norm_text(c)
    expr = None
    for name in KNOWN_TYPES:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
