"""DuckDB SQL equivalents of the streaming queries' final output tables."""

from sectionminer.queries.baskets_sql import MULTILINGUAL_BASKETS
from sectionminer.queries.dumps_sql import IMPORTED_SECTIONS
from sectionminer.queries.inputs_sql import (
    LATEST_REVISIONS,
    sections_sql,
    strip_markup_sql,
)
from sectionminer.queries.mining_sql import (
    RANKED_CROSS_LANGUAGE_PAIRS,
    recommendations_sql,
)

DISTINCT_IMPORTED_SECTIONS = f"SELECT DISTINCT * FROM ({IMPORTED_SECTIONS})"

CURRENT_SECTIONS = f"""
SELECT origin, page_id, revision_id, edited_at AT TIME ZONE 'UTC' AS edited_at, title, {sections_sql("text")} AS sections
FROM ({LATEST_REVISIONS})
"""

DAILY_HEADING_COUNTS = f"""
SELECT (edited_at AT TIME ZONE 'UTC')::DATE AS edit_day, origin, heading,
       count(DISTINCT revision_id) AS n_revisions, count(DISTINCT page_id) AS n_pages
FROM (SELECT *, unnest({sections_sql("text")}) AS heading FROM article_revisions)
WHERE received_at <= edited_at + INTERVAL 24 HOURS GROUP BY ALL
"""

_ENGLISH_BASKETS = f"""
SELECT DISTINCT revision_id, page_id, [{strip_markup_sql("item")} FOR item IN {sections_sql("text")}] AS items
FROM article_revisions WHERE origin = 'enwiki'
"""

REVISION_RECOMMENDATIONS = f"""
SELECT revision_id, rank, page_id, heading, confidence
FROM ({recommendations_sql(_ENGLISH_BASKETS, "revision_id, page_id")})
"""

TOKEN_COUNTS = """
SELECT token, count(*) AS occurrences, count(DISTINCT line_no) AS n_baskets
FROM (SELECT line_no, unnest(string_split(raw_line, chr(9))) AS token FROM basket_lines) GROUP BY token
"""

CROSS_LANGUAGE_PAIRS = (
    f"SELECT token_a, token_b, freq FROM ({RANKED_CROSS_LANGUAGE_PAIRS})"
)

DISTINCT_ENTITY_BASKETS = f"""
SELECT entity_id, list_sort(list_distinct(tokens)) AS tokens,
       list_unique([split_part(token, ':', 1) FOR token IN tokens])::INTEGER AS n_langs
FROM ({MULTILINGUAL_BASKETS})
"""
