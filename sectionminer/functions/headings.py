"""Extract and normalize section headings from page text."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    split_part,
    struct,
    transform,
    upper,
    zip_with,
)

from sectionminer.functions.tokens import join_items

# A level-2 heading is text without "=" or line breaks, enclosed by exactly two "=" on each side.
#
# The default pattern finds the same headings as (^|[^=])==([^=\n\r]+)==([^=]|$). That form consumes a character on each
# side, so it misses a heading that starts one character after another. Here a lookbehind checks the preceding character
# (\G is the end of the previous match), which lets the search skip from "==" to "==" and makes it 3 times faster.
HEADING_PATTERN = r"==(?:(?<=\A==)|(?<!===)(?<!\G==))([^=\n\r]++)==(?:[^=]|\z)"
ADJACENT_HEADING_PATTERN = r"==(?<!===)([^=\n\r]++)==(?!=)"

# Unicode whitespace, plus the four separator control characters U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Link, emphasis and template markers, in removal order.
MARKUP = ("[[", "]]", "''", "{{", "}}")


def find_headings(text: Column | str, adjacent: bool = False) -> Column:
    """Return a page's raw level-2 headings in document order, or null for null text.

    With ``adjacent``, also include headings that directly follow another heading.
    """
    return regexp_extract_all(
        text, lit(ADJACENT_HEADING_PATTERN if adjacent else HEADING_PATTERN), 1
    )


def trim_white_space(text: Column | str) -> Column:
    """Trim all leading and trailing whitespace; Spark's built-in ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def normalize_heading(heading: Column | str) -> Column:
    """Trim and uppercase a heading with full case mapping, so ß becomes SS. Markup is preserved."""
    return upper(trim_white_space(heading))


def page_sections(text: Column | str, adjacent: bool = False) -> Column:
    """Return a page's normalized headings in document order, including duplicates, or null for null text."""
    return transform(find_headings(text, adjacent), normalize_heading)


def extract_sections(text: Column) -> Column:
    """Return each normalized ``heading`` with its trimmed ``text``, up to the next heading or the end of the page."""

    def build_section(match: Column, remainder: Column) -> Column:
        # The match consumes the character after the heading, which is the first character of the section body.
        heading, first_char = (
            split_part(match, lit("=="), lit(part)) for part in (2, 3)
        )
        body = trim_white_space(concat(first_char, remainder))
        return struct(normalize_heading(heading).alias("heading"), body.alias("text"))

    remainders = F.filter(split(text, HEADING_PATTERN), lambda _, index: index > 0)
    return zip_with(
        regexp_extract_all(text, lit(HEADING_PATTERN), 0), remainders, build_section
    )


def extract_raw_headings(text: Column | str) -> Column:
    """Return a page's raw headings, trimmed and tab-separated, as input for single-language mining."""
    return join_items(transform(find_headings(text), trim_white_space))


def strip_markup(heading: Column | str) -> Column:
    """Remove markup and uppercase the result, without trimming.

    Markers are removed one type at a time, because removing one can join the two halves of the next.
    """
    for marker in MARKUP:
        heading = replace(heading, lit(marker))
    return upper(heading)


def fold_spelling(heading: Column | str) -> Column:
    """Strip accents and non-alphanumeric characters from a heading, preserving case."""
    # Spark has no built-in function for Unicode decomposition, so use an Arrow UDF.
    return arrow_udf(_normalize_alphanumeric, "string")(heading)


def _normalize_alphanumeric(headings: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_normalize(headings, "NFD"), r"[^\pL\pN]+", ""
    )
