"""Column expressions for baskets (arrays or text lines) and their language-qualified tokens (``site:HEADING``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    concat,
    concat_ws,
    lit,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
)

ITEM_SEPARATOR = "\t"
SITE_SEPARATOR = ":"

# Characters trimmed from both ends of a basket line: the space and every control character below it.
LINE_PADDING = "".join(chr(code) for code in range(ord(" ") + 1))


def split_items(line: Column | str, strip: bool = True) -> Column:
    """Split a basket line on tabs, keeping empty fields. With ``strip``, trim the line first."""
    return split(btrim(line, lit(LINE_PADDING)) if strip else line, ITEM_SEPARATOR)


def line_items(line: Column | str, distinct: bool = True) -> Column:
    """Trim a basket line and return its non-empty fields, deduplicated by default."""
    items = array_remove(split_items(line), "")
    return distinct_items(items) if distinct else items


def join_items(items: Column | str, freq: Column | None = None) -> Column:
    """Join items with tabs, appending ``freq`` if given."""
    line = array_join(items, ITEM_SEPARATOR)
    return (
        line if freq is None else concat_ws(ITEM_SEPARATOR, line, freq.cast("string"))
    )


def distinct_items(items: Column | str) -> Column:
    """Deduplicate items, preserving the order of first occurrence."""
    return array_distinct(items)


def has_size(items: Column | str, size: int) -> Column:
    """Check whether there are exactly ``size`` items."""
    return F.size(items) == size


def qualify_item(lang: Column | str, heading: Column | str) -> Column:
    """Build a ``site:HEADING`` token from a site and a heading."""
    return concat(lang, lit(SITE_SEPARATOR), heading)


def item_site(token: Column | str) -> Column:
    """Return the site prefix of a token built by ``qualify_item``."""
    return substring_index(token, SITE_SEPARATOR, 1)


def tag_sections(lang: Column, sections: Column | str) -> Column:
    """Pair each heading with its site, as structs of ``lang`` and ``heading``."""
    return transform(
        sections, lambda heading: struct(lang.alias("lang"), heading.alias("heading"))
    )


def item_language(token: Column | str) -> Column:
    """Return a token's first two characters as its language code, even if it has no site prefix."""
    return substring(token, 1, 2)


def count_languages(tokens: Column | str) -> Column:
    """Count the distinct languages among the tokens."""
    return F.size(array_distinct(transform(tokens, item_language)))


def json_line(*columns: Column | str) -> Column:
    """Serialize the columns as one line of valid JSON."""
    return to_json(struct(*columns))
