"""DuckDB SQL reference implementations of the linking, basket and pruning queries."""

from sectionminer.queries.inputs_sql import (
    BASE_STOP_LIST,
    CLEANED_HEADINGS,
    ENTITY_BASKETS,
    multilingual_baskets_sql,
    pair_sides_sql,
    section_rows_sql,
    unpivot_titles_sql,
)

TITLES = unpivot_titles_sql("FROM entity_links")

LINKED_ARTICLES = f"""
SELECT a.page_id, a.origin, a.title, a.sections, t.entity_id
FROM article_sections a JOIN ({TITLES}) t ON a.origin = t.lang AND a.title = t.title
"""

ENTITY_SECTIONS = f"""
SELECT entity_id, [t[1] FOR t IN tagged] AS langs, [t[2] FOR t IN tagged] AS headings
FROM (
    SELECT entity_id, list_sort(flatten(list([[origin, h] FOR h IN sections IF h IS NOT NULL]))) AS tagged
    FROM ({LINKED_ARTICLES}) GROUP BY entity_id
)
"""

CLEAN_SECTION_ROWS = f"""
SELECT * FROM ({section_rows_sql()}) QUALIFY count(DISTINCT lang) OVER (PARTITION BY entity_id) >= 2
"""

MULTILINGUAL_BASKETS = multilingual_baskets_sql(section_rows_sql(stop=BASE_STOP_LIST))

LANGUAGE_PAIR_BASKETS = f"""
SELECT lang_a, lang_b, entity_id,
       list_sort([lang_a || ':' || h FOR h IN side_a] || [lang_b || ':' || h FOR h IN side_b]) AS tokens
FROM ({pair_sides_sql(section_rows_sql())})
"""

SINGLE_LANGUAGE_BASKETS = f"""
SELECT page_id, coalesce(array_to_string(items, chr(9)), '') AS basket FROM ({CLEANED_HEADINGS})
"""

TOKEN_RANKS = """
SELECT token, count(*) AS occurrences, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (SELECT unnest(string_split(raw_line, chr(9))) AS token FROM basket_lines) GROUP BY token
"""

_OCCURRENCES = f"SELECT line_no, unnest(items) AS token FROM ({ENTITY_BASKETS})"

PRUNED_BASKETS = f"""
SELECT line_no, list_sort(list(token)) AS tokens
FROM (SELECT * FROM ({_OCCURRENCES}) QUALIFY count(*) OVER (PARTITION BY token) > 10)
GROUP BY line_no HAVING count(DISTINCT left(token, 2)) >= 2
"""

# Each iteration records its input row count in n_before. The recursion stops once an iteration removes no rows.
STABLE_BASKETS = f"""
WITH RECURSIVE passes AS (
    SELECT line_no, token, -1::BIGINT AS n_before FROM ({_OCCURRENCES})
    UNION ALL
    SELECT line_no, token, n_now FROM (
        SELECT *, count(*) OVER () AS n_now FROM passes
        QUALIFY n_now <> n_before AND count(*) OVER (PARTITION BY token) > 10
    )
    QUALIFY count(DISTINCT left(token, 2)) OVER (PARTITION BY line_no) >= 2
)
SELECT line_no, list_sort(list(token)) AS tokens
FROM (SELECT * FROM passes QUALIFY count(*) OVER (PARTITION BY n_before) = n_before) GROUP BY line_no
"""

CUTOFF_SWEEP = f"""
WITH counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY token) AS n FROM ({_OCCURRENCES}))
SELECT cutoff,
       (SELECT count(DISTINCT token) FROM counted WHERE n > cutoff) AS n_tokens,
       (SELECT count(*) FROM counted WHERE n > cutoff) AS n_occurrences,
       (SELECT count(*) FROM (
           SELECT line_no FROM counted WHERE n > cutoff GROUP BY line_no HAVING count(DISTINCT left(token, 2)) >= 2
       )) AS n_baskets
FROM unnest([0, 1, 2, 5, 10, 20, 50, 100]) cutoffs(cutoff)
"""
