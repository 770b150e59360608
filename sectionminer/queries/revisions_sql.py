"""DuckDB SQL equivalents of the revision and update queries."""

from sectionminer.queries.dumps_sql import ENTITY_LINES
from sectionminer.queries.inputs_sql import (
    LATEST_REVISIONS,
    SITE_COLUMNS,
    SITE_LIST,
    pair_counts_sql,
    raw_headings_sql,
    section_rows_sql,
    sections_sql,
    unpivot_titles_sql,
    trim_sql,
    uppercase_sql,
)

MERGED_SECTIONS = f"""
SELECT origin, page_id, revision_id, title, {sections_sql("text")} AS sections
FROM article_revisions WHERE origin IN {SITE_LIST} AND len(sections) > 0
"""

# DuckDB regexes do not support lookarounds, so first collapse runs of three or more "=" to one.
ADJACENT_SECTIONS = rf"""
SELECT DISTINCT origin, revision_id,
       [{uppercase_sql(trim_sql("h"))}
        FOR h IN regexp_extract_all(regexp_replace(text, '===+', '=', 'g'), '==([^=\n\r]+)==', 1)] AS sections,
       (len(sections) - len({raw_headings_sql("text")}))::INTEGER AS n_recovered
FROM article_revisions WHERE len(sections) > 0
"""

LAST_RAW_SECTIONS = f"""
SELECT origin, page_id, revision_id, edited_at AT TIME ZONE 'UTC' AS edited_at, title,
       coalesce(array_to_string({raw_headings_sql("text")}, chr(9)), '') AS sections
FROM ({LATEST_REVISIONS})
"""

HEADING_RENAMES = f"""
WITH history AS (
    SELECT DISTINCT origin, page_id, revision_id, edited_at, list_sort(list_distinct({sections_sql("text")})) AS later
    FROM article_revisions WHERE text IS NOT NULL
), edits AS (
    SELECT origin, page_id,
           [h FOR h IN earlier IF NOT list_contains(later, h)] AS gone,
           [h FOR h IN later IF NOT list_contains(earlier, h)] AS come
    FROM (
        SELECT *, lag(later) OVER (PARTITION BY origin, page_id ORDER BY edited_at, revision_id) AS earlier FROM history
    )
)
SELECT origin, gone[1] AS old_heading, come[1] AS new_heading, count(*) AS n_renames, count(DISTINCT page_id) AS n_pages
FROM edits WHERE len(gone) = 1 AND len(come) = 1 GROUP BY ALL
"""

UPDATED_SECTIONS = f"""
WITH edited AS (
    SELECT origin, page_id, title, {sections_sql("text")} AS sections, revision_id
    FROM ({LATEST_REVISIONS}) WHERE origin IN {SITE_LIST}
)
SELECT * FROM edited WHERE len(sections) > 0
UNION
SELECT origin, page_id, title, sections, NULL FROM article_sections ANTI JOIN edited USING (origin, page_id)
"""

UPDATED_LINKS = f"""
WITH versions AS (
    SELECT * FROM ({ENTITY_LINES}) WHERE entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY line_no DESC) = 1
)
SELECT entity_id, {SITE_COLUMNS}, line_no FROM versions WHERE status = 'kept'
UNION
SELECT entity_id, {SITE_COLUMNS}, NULL FROM entity_links ANTI JOIN versions USING (entity_id)
"""

MATCH_CHANGES = f"""
SELECT lang_a, lang_b, heading_a, heading_b, coalesce(b.freq, 0) AS freq_before, coalesce(a.freq, 0) AS freq_after,
       CASE WHEN b.is_match AND a.is_match THEN 'kept' WHEN a.is_match THEN 'new' ELSE 'lost' END AS status
FROM ({pair_counts_sql(section_rows_sql())}) b
FULL JOIN ({pair_counts_sql(section_rows_sql(UPDATED_SECTIONS))}) a USING (lang_a, lang_b, heading_a, heading_b)
WHERE b.is_match OR a.is_match
"""

PAIR_MATCHES_WITH_EXAMPLES = f"""
WITH headings AS MATERIALIZED (
    SELECT entity_id, origin, heading, min(page_id) AS page_id
    FROM (SELECT origin, title, page_id, unnest({sections_sql("text")}) AS heading FROM ({LATEST_REVISIONS}))
    JOIN (SELECT entity_id, lang AS origin, title FROM ({unpivot_titles_sql("FROM entity_links")})) USING (origin, title)
    ANTI JOIN stop_headings USING (origin, heading) GROUP BY ALL
), pairs AS MATERIALIZED (
    SELECT entity_id, a.origin AS lang_a, b.origin AS lang_b, a.heading AS heading_a, b.heading AS heading_b,
           a.page_id AS page_a, b.page_id AS page_b
    FROM headings a JOIN headings b USING (entity_id) WHERE a.origin = 'enwiki' AND b.origin = 'itwiki'
)
SELECT lang_a, lang_b, heading_a, heading_b, count(*) AS freq, min(entity_id) AS example_entity_id,
       arg_min(page_a, entity_id) AS page_id_a, arg_min(page_b, entity_id) AS page_id_b
FROM pairs GROUP BY lang_a, lang_b, heading_a, heading_b
HAVING count(*) >= ceil(0.0002::DOUBLE * (SELECT count(DISTINCT entity_id) FROM pairs))
"""
