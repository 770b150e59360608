"""DuckDB SQL reference implementations of the dump queries.

DuckDB has no XML parser, so pages are parsed with regular expressions. These assume the standard dump layout and
detect the two common kinds of malformed record: an unescaped ampersand and a missing closing tag.
"""

from sectionminer.queries.inputs_sql import (
    BASE_STOP_LIST,
    SITE_COLUMNS,
    SITE_LIST,
    cleaned_headings_sql,
    matches_sql,
    multilingual_baskets_sql,
    pair_counts_sql,
    pair_sides_sql,
    frequent_patterns_sql,
    raw_headings_sql,
    association_rules_sql,
    section_rows_sql,
    sections_sql,
    unpivot_titles_sql,
    trim_sql,
    uppercase_sql,
)

_XML_ESCAPES = {
    "&lt;": 60,
    "&gt;": 62,
    "&quot;": 34,
    "&apos;": 39,
    "&#13;": 13,
    "&amp;": 38,
}


def _extract_field_sql(pattern: str) -> str:
    expr = f"regexp_extract(page_xml, '{pattern}', 1)"
    for escape, code_point in _XML_ESCAPES.items():
        expr = f"replace({expr}, '{escape}', chr({code_point}))"
    return f"nullif({expr}, '')"


_PAGE_ID = _extract_field_sql(r"</ns>\s*<id>([^<]*)</id>")
_REVISION_ID = _extract_field_sql(r"<revision>\s*<id>([^<]*)</id>")

_RECORDS = f"""
SELECT record_no, origin,
       try_cast({_PAGE_ID} AS BIGINT) AS page_id,
       try_cast({_extract_field_sql("<ns>([^<]*)</ns>")} AS BIGINT) AS ns,
       {_extract_field_sql("<title>([^<]*)</title>")} AS title,
       contains(page_xml, '<redirect') AS is_redirect,
       {_extract_field_sql('<redirect title="([^"]*)"')} AS redirect_title,
       try_cast({_REVISION_ID} AS BIGINT) AS revision_id,
       try_cast({_extract_field_sql("<timestamp>([^<]*)</timestamp>")} AS TIMESTAMP) AS edited_at,
       {_extract_field_sql("<text[^>]*>([^<]*)</text>")} AS text,
       page_id IS NOT NULL AND ns IS NOT NULL
           AND NOT contains(regexp_replace(page_xml, '&(lt|gt|amp|quot|apos|#[0-9]+);', '', 'g'), '&')
           AND len(regexp_extract_all(page_xml, '<[^/]')) = len(regexp_extract_all(page_xml, '</|<[^<>]*/>'))
           AS is_valid
FROM page_dump
"""

PAGE_CATALOGUE = f"""
SELECT * EXCLUDE (text, is_valid), coalesce(length(text), 0) AS text_chars FROM ({_RECORDS}) WHERE is_valid
"""

IMPORTED_ARTICLES = f"""
SELECT origin, page_id, title, revision_id, edited_at, text
FROM ({_RECORDS}) WHERE is_valid AND ns = 0 AND NOT is_redirect
"""

PAGE_STATUS_COUNTS = f"""
SELECT origin,
       CASE WHEN NOT is_valid THEN 'bad' WHEN ns <> 0 THEN 'other_namespace' WHEN is_redirect THEN 'redirect'
            WHEN text IS NULL THEN 'no_text' ELSE 'article' END AS status,
       count(*) AS n_records, count(DISTINCT page_id) FILTER (is_valid) AS n_pages
FROM ({_RECORDS}) GROUP BY ALL
"""

ENTITY_LINES = f"""
SELECT line_no, entity ->> '$.id' AS entity_id, entity -> '$.sitelinks' AS sitelinks,
       CASE WHEN rest IN ('', '[', ']') THEN 'frame'
            WHEN json_type(entity) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN entity_id IS NULL THEN 'no_id'
            WHEN json_type(sitelinks) IS DISTINCT FROM 'OBJECT' THEN 'no_sitelinks'
            WHEN len(list_intersect(json_keys(sitelinks), {SITE_LIST})) < 2 THEN 'too_few_sites'
            ELSE 'kept' END AS status,
       {", ".join(f"sitelinks ->> '$.{site}.title' AS {site}" for site in SITE_COLUMNS.split(", "))}
FROM (SELECT line_no, regexp_replace(raw_line, ',$', '') AS rest, try_cast(rest AS JSON) AS entity FROM entity_dump)
"""

SITELINKS = f"""
SELECT line_no, site, entity_id, sitelinks ->> ('/' || site || '/title') AS title
FROM (SELECT *, unnest(json_keys(sitelinks)) AS site FROM ({ENTITY_LINES}) WHERE status IN ('kept', 'too_few_sites'))
"""

IMPORTED_LINKS = (
    f"SELECT entity_id, {SITE_COLUMNS} FROM ({ENTITY_LINES}) WHERE status = 'kept'"
)

ENTITY_STATUS_COUNTS = f"""
SELECT status, count(*) AS n_lines, count(DISTINCT entity_id) AS n_entities FROM ({ENTITY_LINES}) GROUP BY status
"""

RESOLVED_LINKS = f"""
WITH RECURSIVE known AS MATERIALIZED (
    SELECT origin, title, bool_or(NOT is_redirect) AS is_article, min(redirect_title) AS target
    FROM ({_RECORDS}) WHERE is_valid AND ns = 0 GROUP BY ALL
), walk AS (
    SELECT DISTINCT entity_id, lang, title, title AS here, []::VARCHAR[] AS visited FROM ({unpivot_titles_sql(IMPORTED_LINKS)})
    UNION ALL
    SELECT w.entity_id, w.lang, w.title, k.target, list_append(w.visited, w.here)
    FROM walk w JOIN known k ON k.origin = w.lang AND k.title = w.here
    WHERE NOT k.is_article AND k.target IS NOT NULL AND NOT list_contains(w.visited, w.here)
)
SELECT w.entity_id, w.lang, w.title,
       CASE WHEN k.is_article THEN if(len(visited) = 0, 'direct', 'redirected')
            WHEN list_contains(visited, here) THEN 'loop' ELSE 'broken' END AS status,
       if(k.is_article, here, NULL) AS final_title, if(k.is_article, len(visited), NULL)::INTEGER AS hops
FROM walk w LEFT JOIN known k ON k.origin = w.lang AND k.title = w.here
QUALIFY row_number() OVER (PARTITION BY w.entity_id, w.lang, w.title ORDER BY len(visited) DESC) = 1
"""

IMPORTED_SECTIONS = f"""
SELECT origin, page_id, revision_id, title, {sections_sql("text")} AS sections
FROM ({IMPORTED_ARTICLES}) WHERE origin IN {SITE_LIST} AND len(sections) > 0
"""

BASKETS_FROM_DUMPS = multilingual_baskets_sql(
    section_rows_sql(IMPORTED_SECTIONS, IMPORTED_LINKS, BASE_STOP_LIST)
)

RULES_FROM_DUMPS = f"""
SELECT antecedent, consequent, confidence
FROM ({association_rules_sql(frequent_patterns_sql(f"SELECT tokens AS items FROM ({BASKETS_FROM_DUMPS})", 0.0002), 0.005)})
"""

_SECTION_ROWS = section_rows_sql(IMPORTED_SECTIONS, IMPORTED_LINKS)

MATCHES_FROM_DUMPS = matches_sql(_SECTION_ROWS)

_MOVED_LINKS = f"""
SELECT entity_id, {", ".join(f"if(lang = '{site}', final_title, NULL) AS {site}" for site in SITE_COLUMNS.split(", "))}
FROM ({RESOLVED_LINKS})
"""

MATCH_CHANGES_BY_REDIRECTS = f"""
WITH was AS MATERIALIZED ({pair_counts_sql(_SECTION_ROWS)}),
moved AS MATERIALIZED ({pair_counts_sql(section_rows_sql(IMPORTED_SECTIONS, _MOVED_LINKS))})
SELECT lang_a, lang_b, heading_a, heading_b, coalesce(was.freq, 0) AS freq_before, moved.freq AS freq_after,
       coalesce(sizes.n, 0) AS n_before, moved.n AS n_after,
       CASE WHEN NOT moved.is_match THEN 'lost' WHEN was.is_match THEN 'kept' ELSE 'new' END AS status
FROM moved LEFT JOIN was USING (lang_a, lang_b, heading_a, heading_b)
LEFT JOIN (SELECT DISTINCT lang_a, lang_b, n FROM was) sizes USING (lang_a, lang_b)
WHERE moved.is_match OR was.is_match
"""

# The control characters chr(1) and chr(2) cannot appear in XML, so they are safe start and end delimiters for headings.
_MARKED_TEXT = r"""
regexp_replace(text, '(^|[^=])==([^=\n\r]+)==([^=]|$)', '\1' || chr(1) || '\2' || chr(2) || '\3', 'g')
"""

PAIRED_SECTION_TEXTS = f"""
WITH sides AS MATERIALIZED ({pair_sides_sql(_SECTION_ROWS)}), scored AS (
    SELECT *, 2 * freq / (n_a + n_b) AS dice FROM ({MATCHES_FROM_DUMPS})
    NATURAL JOIN (SELECT lang_a, lang_b, heading_a, count(*) n_a FROM sides, unnest(side_a) a(heading_a) GROUP BY ALL)
    NATURAL JOIN (SELECT lang_a, lang_b, heading_b, count(*) n_b FROM sides, unnest(side_b) b(heading_b) GROUP BY ALL)
    WHERE freq >= 5
), best AS (
    SELECT * FROM scored
    QUALIFY row_number() OVER (PARTITION BY lang_a, lang_b, heading_a ORDER BY dice DESC, freq DESC, heading_b) = 1
        AND row_number() OVER (PARTITION BY lang_a, lang_b, heading_b ORDER BY dice DESC, freq DESC, heading_a) = 1
), sections AS (
    SELECT lang, title, {uppercase_sql(trim_sql("split_part(piece, chr(2), 1)"))} AS heading,
           {trim_sql("split_part(piece, chr(2), 2)")} AS body
    FROM (
        SELECT origin AS lang, title, unnest(string_split({_MARKED_TEXT}, chr(1))[2:]) AS piece
        FROM ({IMPORTED_ARTICLES})
    )
), texts AS MATERIALIZED (
    SELECT entity_id, lang, heading, first(body ORDER BY length(body) DESC, body) AS body
    FROM sections JOIN ({unpivot_titles_sql(IMPORTED_LINKS)}) USING (lang, title) GROUP BY entity_id, lang, heading
)
SELECT a.entity_id, lang_a, lang_b, heading_a, heading_b, a.body AS text_a, b.body AS text_b
FROM best JOIN texts a ON a.lang = lang_a AND a.heading = heading_a
JOIN texts b ON b.lang = lang_b AND b.heading = heading_b AND b.entity_id = a.entity_id
"""

_RAW_SECTIONS = f"""
SELECT DISTINCT origin, page_id, array_to_string({raw_headings_sql("text")}, chr(9)) AS sections FROM ({IMPORTED_ARTICLES})
"""

_SITE_BASKETS = f"""
SELECT origin, [h FOR h IN items IF h <> '' AND NOT list_contains(coalesce(listed, []), h)] AS items
FROM ({cleaned_headings_sql(_RAW_SECTIONS)})
LEFT JOIN (SELECT origin, list(heading) AS listed FROM ({BASE_STOP_LIST}) GROUP BY origin) USING (origin)
"""

SITE_RULES = f"""
SELECT antecedent, consequent, confidence, scope AS origin
FROM ({association_rules_sql(frequent_patterns_sql(_SITE_BASKETS, 0.00001, "origin"), 0.001)})
"""
