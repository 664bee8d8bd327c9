"""Scalar column expressions: token fields, unit scaling, labels, dates and names.

Everything here builds a native Spark ``Column``; nothing calls back into Python
per row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month number to label, January first. September is written SEPT.
MONTH_LABELS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                "JUL", "AUG", "SEPT", "OCT", "NOV", "DEC"]

# Factor applied to a precipitation amount by its trailing flag letter;
# any other letter keeps the amount as it is.
PRECIPITATION_FACTORS = {"A": 4.0, "B": 2.0, "C": 4.0 / 3.0, "E": 2.0}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c: str | Column) -> Column:
    """Collapse every run of spaces to one space. Tabs and the ends are left alone."""
    return F.regexp_replace(_col(c), " +", " ")


def tokens(c: str | Column) -> Column:
    """Tokens of a line split at runs of spaces.

    Equal to collapsing each run to one space and splitting at single spaces: a
    leading run gives an empty first token and a trailing run an empty last one.
    """
    return F.split(_col(c), " +")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body`` (Column -> Column).

    Spark inlines a projected expression into every filter or field that uses it;
    binding it as a lambda argument keeps an expensive value such as a split line
    from being recomputed for each use.
    """
    return F.get(F.transform(F.array(value), body), 0)


def token(toks: Column, index: int) -> Column:
    """Token ``index`` (from 0) of a token array, or null when the line is shorter."""
    return F.get(toks, index)


def month_of_compact_date(c: str | Column) -> Column:
    """Month number from ``yyyyMMdd`` text: characters 5 and 6, null unless two digits."""
    mm = F.substring(_col(c), 5, 2)
    return F.when(mm.rlike("^[0-9]{2}$"), mm.cast("int"))


def scale_by_suffix(c: str | Column, factors: Mapping[str, float] = PRECIPITATION_FACTORS,
                    ) -> Column:
    """Number with an optional trailing flag letter, scaled by that letter's factor.

    A value ending in a digit is read as it is. Otherwise the last character is
    removed and the rest multiplied by ``factors[letter]`` (1 for letters not
    listed). Unparsable text gives null.
    """
    text = _col(c)
    last = F.substring(text, -1, 1)
    without_flag = F.substr(text, F.lit(1), F.length(text) - 1)
    factor = F.lit(1.0)
    for letter, value in sorted(factors.items(), reverse=True):
        factor = F.when(last == letter, F.lit(value)).otherwise(factor)
    flagged = without_flag.try_cast("double") * factor
    return F.when(last.rlike("^[0-9]$"), text.try_cast("double")).otherwise(flagged)


def month_label(c: str | Column, labels: list[str] = MONTH_LABELS) -> Column:
    """Label of month number 1 to 12; any other value gives null."""
    pairs = []
    for number, label in enumerate(labels, start=1):
        pairs += [F.lit(number), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def age_years(dob: str | Column, as_of: str | Column) -> Column:
    """Whole years completed from ``dob`` to ``as_of``.

    The year difference, less one while the birthday's month and day have not been
    reached; someone born on 29 February turns a year older on 1 March.
    """
    d, a = _col(dob), _col(as_of)
    before_birthday = (F.month(a) < F.month(d)) | (
        (F.month(a) == F.month(d)) & (F.dayofmonth(a) < F.dayofmonth(d)))
    return (F.year(a) - F.year(d) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def lower_each(c: str | Column) -> Column:
    """Every character in lower case by itself: a capital sigma at the end of a word becomes σ, not ς."""
    return F.lower(F.replace(_col(c), F.lit("Σ"), F.lit("σ")))


def capitalize_first(c: str | Column) -> Column:
    """First character upper case, every other character lower case ('DE LA CRUZ' -> 'De la cruz')."""
    text = _col(c)
    return F.concat(F.upper(F.substring(text, 1, 1)), lower_each(F.substr(text, F.lit(2))))


def round_half_even(c: str | Column) -> Column:
    """Round to a whole number, halves to the even neighbour."""
    return F.bround(_col(c), 0)
