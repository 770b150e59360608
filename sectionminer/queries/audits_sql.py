"""DuckDB SQL reference implementations of the exact audit queries."""

from sectionminer.queries.baskets_sql import LINKED_ARTICLES, TITLES
from sectionminer.queries.inputs_sql import (
    SITE_LIST,
    SITE_PAIRS,
    section_rows_sql,
    uppercase_sql,
)

_NORMALIZED_TITLE = uppercase_sql("trim(replace(title, '_', ' '), ' ')")
_ARTICLES = "SELECT DISTINCT origin, page_id, [h FOR h IN sections IF h IS NOT NULL] AS sections FROM article_sections"

LINK_COVERAGE = f"""
WITH written AS (
    SELECT DISTINCT origin AS site, title, {_NORMALIZED_TITLE} AS loose FROM article_sections WHERE title IS NOT NULL
), linked AS (SELECT DISTINCT lang AS site, title, {_NORMALIZED_TITLE} AS loose FROM ({TITLES})),
dangling AS (SELECT * FROM linked ANTI JOIN written USING (site, title))
SELECT lang,
       (SELECT count(*) FROM written JOIN linked USING (site, title) WHERE site = lang) AS n_matched,
       (SELECT count(*) FROM written ANTI JOIN linked USING (site, title) WHERE site = lang) AS n_unlinked,
       (SELECT count(*) FROM dangling WHERE site = lang) AS n_dangling,
       (SELECT count(*) FROM dangling SEMI JOIN written USING (site, loose) WHERE site = lang) AS n_near_misses
FROM unnest({SITE_LIST}) sites(lang)
"""


def _count_shared_entities_sql(source_query: str, site_col: str) -> str:
    return f"""(
        SELECT count(*) FROM (SELECT list({site_col}) AS langs FROM ({source_query}) GROUP BY entity_id)
        WHERE list_has_all(langs, [lang_a, lang_b])
    )"""


LANGUAGE_PAIR_OVERLAP = f"""
SELECT *, ceil(0.0002::DOUBLE * n_baskets)::BIGINT AS min_count FROM (
    SELECT lang_a, lang_b,
           {_count_shared_entities_sql(TITLES, "lang")} AS n_linked,
           {_count_shared_entities_sql(LINKED_ARTICLES, "origin")} AS n_with_articles,
           {_count_shared_entities_sql(section_rows_sql(), "lang")} AS n_baskets
    FROM ({SITE_PAIRS})
)
"""

STOP_LIST_CANDIDATES = f"""
WITH spread AS (
    SELECT origin, heading, total, count(*) AS n_articles
    FROM (SELECT origin, count(*) OVER (PARTITION BY origin) AS total, unnest(list_distinct(sections)) AS heading
          FROM ({_ARTICLES}))
    GROUP BY ALL
)
SELECT origin, heading, row_number() OVER (PARTITION BY origin ORDER BY n_articles DESC, heading)::INTEGER AS rank,
       n_articles, n_articles / total AS share, alignment_only IS NOT NULL AS is_listed
FROM spread LEFT JOIN stop_headings USING (origin, heading) QUALIFY rank <= 50
"""

STOP_LIST_IMPACT = f"""
WITH lists AS (
    SELECT origin, 'base' AS stop_list, list(heading) AS listed
    FROM stop_headings WHERE NOT alignment_only GROUP BY origin
    UNION ALL
    SELECT origin, 'alignment', list(heading) FROM stop_headings GROUP BY origin
)
SELECT origin, stop_list, count(*) AS n_articles, sum(len(sections))::BIGINT AS n_headings,
       sum(removed)::BIGINT AS n_removed, count(*) FILTER (removed = len(sections)) AS n_emptied
FROM (
    SELECT *, len([h FOR h IN sections IF list_contains(listed, h)]) AS removed
    FROM (SELECT *, unnest(['base', 'alignment']) AS stop_list FROM ({_ARTICLES}))
    LEFT JOIN lists USING (origin, stop_list)
)
GROUP BY ALL
"""

CONFLICTING_ENTITIES = f"""
WITH RECURSIVE conflicts AS MATERIALIZED (
    SELECT DISTINCT x.entity_id AS near, y.entity_id AS far
    FROM ({TITLES}) x JOIN ({TITLES}) y USING (lang, title) WHERE x.entity_id <> y.entity_id
), reach AS (
    SELECT near AS entity_id, near AS member FROM conflicts
    UNION
    SELECT entity_id, far FROM reach JOIN conflicts ON near = member
)
SELECT entity_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY entity_id
"""
