"""Text clean-up of model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the information separators U+001C..U+001F, the set a
# Python-style strip removes.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space; inner white space stays. NULL stays NULL.

    The trailing branch may only start where a run of white space starts (look-behind) and
    never backtracks (possessive), so a long inner run costs linear, not quadratic, time.
    """
    return F.regexp_replace(text, rf"^{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z", "")


def json_strict(stripped: Column) -> Column:
    """The stripped reply when it begins with '{' and ends with '}', else NULL."""
    return F.when(stripped.startswith("{") & stripped.endswith("}"), stripped)


def json_lenient(stripped: Column) -> Column:
    """From the first '{' through the last '}', without balancing braces.

    NULL when either brace is missing; the empty string when the last '}' comes before the
    first '{'.
    """
    first = F.instr(stripped, "{")
    last = F.length(stripped) - F.instr(F.reverse(stripped), "}") + 1
    has_both = (first > 0) & (F.instr(stripped, "}") > 0)
    return F.when(
        has_both,
        F.when(last >= first, F.substring(stripped, first, last - first + 1)).otherwise(F.lit("")),
    )


def starts_with_ignoring_case(text: Column, prefix: Column) -> Column:
    """Literal prefix test on lower-cased text: '%' and '_' are ordinary characters."""
    return F.startswith(F.lower(text), F.lower(prefix))


def plain_text(text: Column) -> Column:
    """Lower case, no white space at the ends, single spaces inside."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{IsWhite_Space}+", " "), "^ | $", "")
