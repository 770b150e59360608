"""DuckDB SQL reference implementations of the alignment queries."""

from sectionminer.queries.inputs_sql import (
    SITE_LIST,
    matches_sql,
    pair_counts_sql,
    pair_sides_sql,
    section_rows_sql,
)

_DISTINCT_SECTION_ROWS = f"SELECT DISTINCT * FROM ({section_rows_sql()})"
_PAIR_SIDES = pair_sides_sql(_DISTINCT_SECTION_ROWS)

MATCHES = matches_sql(_DISTINCT_SECTION_ROWS)

SAME_LANGUAGE_MATCHES = f"""
WITH baskets AS MATERIALIZED ({_PAIR_SIDES}), placed AS (
    SELECT lang_a, lang_b, entity_id, n, lang_a AS lang, unnest(side_a) AS heading FROM baskets
    UNION ALL
    SELECT lang_a, lang_b, entity_id, n, lang_b, unnest(side_b) FROM baskets
)
SELECT lang_a, lang_b, lang, x.heading AS heading_1, y.heading AS heading_2, count(*) AS freq
FROM placed x JOIN placed y USING (lang_a, lang_b, entity_id, n, lang)
WHERE x.heading < y.heading
GROUP BY lang_a, lang_b, lang, heading_1, heading_2, n HAVING count(*) >= ceil(0.0002::DOUBLE * n)
"""

ALL_PAIR_MATCHES = f"""
SELECT *, lang_a AS site_a, lang_b AS site_b FROM ({MATCHES})
UNION ALL
SELECT lang_a, lang_b, heading_1, heading_2, freq, lang, lang FROM ({SAME_LANGUAGE_MATCHES})
"""


def _heading_counts_sql(side: str) -> str:
    return f"""
    SELECT lang_a, lang_b, heading_{side}, count(*) AS n_{side}
    FROM (SELECT *, unnest(side_{side}) AS heading_{side} FROM ({_PAIR_SIDES})) GROUP BY ALL
    """


MATCH_SCORES = f"""
SELECT lang_a, lang_b, heading_a, heading_b, freq, n_a, n_b, freq / n_a AS confidence_ab, freq / n_b AS confidence_ba,
       freq * n / (n_a * n_b) AS lift, 2 * freq / (n_a + n_b) AS dice
FROM ({pair_counts_sql(_DISTINCT_SECTION_ROWS)})
JOIN ({_heading_counts_sql("a")}) USING (lang_a, lang_b, heading_a)
JOIN ({_heading_counts_sql("b")}) USING (lang_a, lang_b, heading_b)
WHERE is_match
"""


def _symmetrize_matches_sql(matches: str) -> str:
    return f"""
    WITH one_way AS MATERIALIZED ({matches})
    SELECT lang_a AS source_lang, heading_a AS source_heading, lang_b AS target_lang, heading_b AS target_heading,
           freq, dice
    FROM one_way
    UNION ALL
    SELECT lang_b, heading_b, lang_a, heading_a, freq, dice FROM one_way
    """


TOP_TRANSLATIONS = f"""
SELECT source_lang, source_heading, target_lang,
       row_number() OVER (
           PARTITION BY source_lang, source_heading, target_lang ORDER BY dice DESC, freq DESC, target_heading
       )::INTEGER AS rank,
       target_heading, freq, dice
FROM ({_symmetrize_matches_sql(MATCH_SCORES)}) QUALIFY rank <= 3
"""

MUTUAL_BEST_MATCHES = f"""
SELECT lang_a, lang_b, heading_a, heading_b, freq, dice FROM ({MATCH_SCORES}) WHERE freq >= 5
QUALIFY row_number() OVER (PARTITION BY lang_a, lang_b, heading_a ORDER BY dice DESC, freq DESC, heading_b) = 1
    AND row_number() OVER (PARTITION BY lang_a, lang_b, heading_b ORDER BY dice DESC, freq DESC, heading_a) = 1
"""

ALIGNMENT_ACCURACY = f"""
WITH proposed AS (
    SELECT 'frequent' AS method, lang_a, lang_b, heading_a, heading_b, freq FROM ({MATCHES})
    UNION
    SELECT 'mutual_best', lang_a, lang_b, heading_a, heading_b, freq FROM ({MUTUAL_BEST_MATCHES})
    UNION
    SELECT 'best_for_either', unnest([source_lang, target_lang]), unnest([target_lang, source_lang]),
           unnest([source_heading, target_heading]), unnest([target_heading, source_heading]), freq
    FROM ({TOP_TRANSLATIONS}) WHERE rank = 1
), judged AS (
    SELECT *, unnest(['frequent', 'best_for_either', 'mutual_best']) AS method
    FROM heading_labels WHERE is_match IS NOT NULL
)
SELECT method, count(*) FILTER (is_match) AS n_true, count(freq) AS n_proposed,
       count(freq) FILTER (is_match) AS n_correct,
       n_correct / nullif(n_proposed, 0) AS precision, n_correct / nullif(n_true, 0) AS recall
FROM judged LEFT JOIN proposed USING (method, lang_a, lang_b, heading_a, heading_b) GROUP BY method
"""

PIVOT_TRANSLATIONS = f"""
WITH best AS MATERIALIZED ({MUTUAL_BEST_MATCHES}), bridged AS (
    SELECT x.lang_b AS lang_a, y.lang_b, x.heading_b AS heading_a, y.heading_b, x.heading_a AS pivot_heading
    FROM best x JOIN best y ON x.lang_a = 'enwiki' AND y.lang_a = 'enwiki' AND x.heading_a = y.heading_a
    WHERE list_position({SITE_LIST}, x.lang_b) < list_position({SITE_LIST}, y.lang_b)
)
SELECT bridged.*, coalesce(direct.freq, 0) AS direct_freq, best.freq IS NOT NULL AS is_confirmed
FROM bridged
LEFT JOIN ({pair_counts_sql(_DISTINCT_SECTION_ROWS)}) direct USING (lang_a, lang_b, heading_a, heading_b)
LEFT JOIN best USING (lang_a, lang_b, heading_a, heading_b)
"""

MISSING_SECTIONS = f"""
WITH present AS MATERIALIZED ({_DISTINCT_SECTION_ROWS})
SELECT r.entity_id, target_lang AS lang, target_heading AS heading, count(DISTINCT source_lang)::INTEGER AS n_sources
FROM present r JOIN ({_symmetrize_matches_sql(MUTUAL_BEST_MATCHES)}) ON source_lang = r.lang AND source_heading = r.heading
SEMI JOIN present site ON site.entity_id = r.entity_id AND site.lang = target_lang
ANTI JOIN present own ON own.entity_id = r.entity_id AND own.lang = target_lang AND own.heading = target_heading
GROUP BY ALL
"""

CONCEPT_CLUSTERS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({_symmetrize_matches_sql(MUTUAL_BEST_MATCHES)}), reach AS (
    SELECT source_lang AS lang, source_heading AS heading, source_lang AS far_lang, source_heading AS far_heading
    FROM edges
    UNION
    SELECT lang, heading, target_lang, target_heading
    FROM reach JOIN edges ON source_lang = far_lang AND source_heading = far_heading
)
SELECT lang, heading, min(far_lang || ':' || far_heading) AS concept, count(*) AS n_headings,
       count(DISTINCT far_lang)::INTEGER AS n_langs
FROM reach GROUP BY ALL
"""

TRANSLATION_PROBABILITIES = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT lang_a, lang_b, entity_id, heading_a, unnest(side_b) AS heading_b
    FROM (SELECT *, unnest(side_a) AS heading_a FROM ({_PAIR_SIDES}))
), estimates AS (
    SELECT DISTINCT 0 AS iteration, lang_a, lang_b, heading_a, heading_b, 1::DOUBLE AS probability FROM cells
    UNION ALL
    SELECT iteration + 1, lang_a, lang_b, heading_a, heading_b,
           sum(share) / sum(sum(share)) OVER (PARTITION BY lang_a, lang_b, heading_a)
    FROM (
        SELECT *, probability / sum(probability) OVER (PARTITION BY lang_a, lang_b, entity_id, heading_b) AS share
        FROM cells JOIN estimates USING (lang_a, lang_b, heading_a, heading_b) WHERE iteration < 5
    )
    GROUP BY iteration, lang_a, lang_b, heading_a, heading_b
)
SELECT lang_a, lang_b, heading_a, heading_b, probability
FROM estimates SEMI JOIN ({MATCHES}) USING (lang_a, lang_b, heading_a, heading_b) WHERE iteration = 5
"""
