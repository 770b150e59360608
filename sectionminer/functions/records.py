"""Parse XML page and JSON entity dump records. Malformed records get a status instead of failing the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    concat,
    date_from_unix_date,
    explode,
    floor,
    from_json,
    from_xml,
    get,
    left,
    length,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    unix_seconds,
    when,
)

# All fields are read as strings and cast later, so a malformed field does not invalidate the whole record. Declaring
# ``text`` as a string also preserves whitespace-only values, which a struct with ``_VALUE`` would lose.
PAGE_SCHEMA = (
    "title string, ns string, id string, redirect struct<_title: string>, "
    "revision struct<id: string, timestamp: string, text: string>, unreadable string"
)
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "ignoreSurroundingSpaces": "false",
}

# CDATA sections, comments and processing instructions, where tag-like text is not markup.
_LITERAL_TEXT = r"(?s)<!(\[)CDATA\[.*?]]>|<!--(?:[^-]++|-(?!-))*+-->|<\?.*?\?>"
_QUOTED = "\"[^\"]*+\"|'[^']*+'"
_TAG = f"<(?:[^<>\"']++|{_QUOTED})*+>"
_NOT_IN_NAMES = r":\x{10000}-\x{10FFFF}"
_INVALID_NAME_PATTERN = rf"<(?:[^<>\"'{_NOT_IN_NAMES}]++|{_QUOTED}|(?<=[\s</]xml):(?=[\pL_]))*+[{_NOT_IN_NAMES}]"

# ``sitelinks`` is a variant because dumps serialize an empty one as a list, which must not count as malformed JSON.
ENTITY_SCHEMA = "struct<id: string, sitelinks: variant>"
SITELINKS_TYPE = "map<string, struct<title: string>>"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unreadable",
    "allowSingleQuotes": "false",
}

_SECONDS_PER_DAY = 24 * 60 * 60


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that downstream filters reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would parse each record
    once per predicate. It does not push filters through a generator.
    """
    return explode(array(value))


def parse_page(xml: Column | str) -> Column:
    """Parse a page element into a ``PAGE_SCHEMA`` struct; ``unreadable`` is set if the XML is malformed."""
    return from_xml(xml, PAGE_SCHEMA, _XML_OPTIONS)


def is_single_element(xml: Column, tag: str) -> Column:
    """Check that the text is exactly one ``tag`` element. The XML parser ignores the root name and trailing content."""
    markup = _mask_literal_text(xml)
    return markup.rlike(rf"\A\s*<{tag}[\s>]") & ~markup.rlike(rf"</{tag}\s*>\s*\S")


def has_undetected_xml_error(xml: Column) -> Column:
    """Check whether the text violates an XML well-formedness rule that Spark's parser does not enforce.

    These rules forbid the characters U+FFFE and U+FFFF, ``]]>`` in text, and names with an undeclared namespace prefix
    or a character above U+FFFF.
    """
    markup = _mask_literal_text(xml)
    has_invalid_char = xml.contains("\ufffe") | xml.contains("\uffff")
    has_unmatched_cdata_end = xml.contains("]]>") & regexp_replace(
        markup, _TAG, " "
    ).contains("]]>")
    return (
        has_invalid_char
        | has_unmatched_cdata_end
        | (markup.rlike(_INVALID_NAME_PATTERN) & ~xml.contains("xmlns:"))
    )


def escape_literal_tags(xml: Column, tag: str) -> Column:
    """Rewrite the XML so that the start and end tags of ``tag`` appear verbatim only where they are markup.

    Occurrences in CDATA are split across two sections; in comments and processing instructions, a space is inserted.
    """

    def escape_segment(segment: Column) -> Column:
        replacement = when(segment.startswith("<!["), "<]]><![CDATA[").otherwise("< ")
        return regexp_replace(segment, rf"(?<!\A)<(?=/?{tag})", replacement)

    segments = regexp_extract_all(xml, lit(f"{_LITERAL_TEXT}|<?[^<]*+"), 0)
    return when(
        _may_contain_literal_text(xml),
        array_join(transform(segments, escape_segment), ""),
    ).otherwise(xml)


def _may_contain_literal_text(xml: Column) -> Column:
    return xml.contains("<!") | xml.contains("<?")


def _mask_literal_text(xml: Column) -> Column:
    """Replace comments and processing instructions with whitespace, and CDATA with one placeholder character."""
    return when(
        _may_contain_literal_text(xml), regexp_replace(xml, _LITERAL_TEXT, " $1 ")
    ).otherwise(xml)


def parse_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input."""
    iso_pattern = r"\A\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    with_offset = when(text.rlike(iso_pattern + r"(Z|[+-][\d:]+)\s*\z"), text).when(
        text.rlike(iso_pattern + r"\s*\z"),
        concat(regexp_replace(text, r"\s+\z", ""), lit("Z")),
    )
    return with_offset.try_cast("timestamp")


def utc_date(time: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def strip_trailing_comma(line: Column) -> Column:
    """Remove the trailing comma, if any, from a line of a JSON array."""
    return when(line.endswith(","), left(line, length(line) - 1)).otherwise(line)


def parse_entity(line: Column) -> Column:
    """Parse a dump line into a struct of ``id`` and ``sitelinks``; null unless it is one complete JSON object.

    ``sitelinks`` maps each site to its link, and is null unless that field is a JSON object.
    """
    # The JSON parser stops after the first value. Wrapping the line makes trailing content a parse error.
    wrapped = concat(
        lit('{"values":['), strip_trailing_comma(line), lit('],"closed":true}')
    )
    parsed = from_json(
        wrapped,
        f"values array<{ENTITY_SCHEMA}>, closed boolean, unreadable string",
        _JSON_OPTIONS,
    )
    return get(transform(array(parsed), _unwrap_entity), 0)


def _unwrap_entity(wrapper: Column) -> Column:
    entity = get(wrapper["values"], 0)
    is_complete = (
        wrapper["unreadable"].isNull()
        & wrapper["closed"]
        & (size(wrapper["values"]) == 1)
    )
    sitelinks = try_variant_get(entity["sitelinks"], "$", SITELINKS_TYPE)
    return when(
        is_complete & entity.isNotNull(),
        struct(entity["id"].alias("id"), sitelinks.alias("sitelinks")),
    )


def site_title(sitelinks: Column | str, site: str) -> Column:
    """Return the article title for a site, or null if the link or its title is missing."""
    return try_element_at(sitelinks, lit(site))["title"]


def count_sites(sitelinks: Column | str, sites: Sequence[str]) -> Column:
    """Count the ``sites`` that are keys of ``sitelinks``, including those whose link is null or has no title."""
    return size(array_intersect(map_keys(sitelinks), lit(list(sites))))
