"""DuckDB SQL equivalents of the itemset and rule queries."""

from sectionminer.queries.baskets_sql import LANGUAGE_PAIR_BASKETS, PRUNED_BASKETS
from sectionminer.queries.inputs_sql import (
    ARTICLE_BASKETS,
    ENTITY_BASKETS,
    frequent_patterns_sql,
    association_rules_sql,
)

_ITEMSET_TEXT_COLUMNS = (
    "array_to_string(items, chr(9)) AS itemset, len(items)::INTEGER AS n_items, freq"
)
_MULTILINGUAL_SETS = frequent_patterns_sql(ENTITY_BASKETS, 0.0002)
_SINGLE_LANGUAGE_SETS = frequent_patterns_sql(ARTICLE_BASKETS, 0.00001)

MULTILINGUAL_ITEMSETS = f"SELECT {_ITEMSET_TEXT_COLUMNS} FROM ({_MULTILINGUAL_SETS})"
SINGLE_LANGUAGE_ITEMSETS = (
    f"SELECT {_ITEMSET_TEXT_COLUMNS} FROM ({_SINGLE_LANGUAGE_SETS})"
)

MULTILINGUAL_RULES = f"SELECT antecedent, consequent, confidence FROM ({association_rules_sql(_MULTILINGUAL_SETS, 0.005)})"
SINGLE_LANGUAGE_RULES = f"SELECT antecedent, consequent, confidence FROM ({association_rules_sql(_SINGLE_LANGUAGE_SETS, 0.001)})"

PRUNED_RULES = f"""
SELECT antecedent, consequent, confidence
FROM ({association_rules_sql(frequent_patterns_sql(f"SELECT tokens AS items FROM ({PRUNED_BASKETS})", 0.0002), 0.005)})
"""

RANKED_CROSS_LANGUAGE_PAIRS = f"""
SELECT items[1] AS token_a, items[2] AS token_b, freq, rank() OVER (ORDER BY freq DESC) AS rank
FROM ({_MULTILINGUAL_SETS}) WHERE len(items) = 2 AND left(items[1], 2) <> left(items[2], 2)
"""

CLOSED_ITEMSETS = f"""
WITH frequent AS MATERIALIZED ({_MULTILINGUAL_SETS}),
supersets AS (SELECT others AS items, max(confidence) AS best FROM ({association_rules_sql("FROM frequent", 0)}) GROUP BY others)
SELECT {_ITEMSET_TEXT_COLUMNS}, best IS NULL AS is_maximal
FROM frequent LEFT JOIN supersets USING (items) WHERE coalesce(best, 0) < 1
"""

CROSS_LANGUAGE_RULE_MEASURES = f"""
WITH frequent AS MATERIALIZED ({_MULTILINGUAL_SETS}),
shares AS (SELECT items[1] AS consequent, (SELECT count(*) FROM basket_lines) AS n, freq AS n_consequent
           FROM frequent WHERE len(items) = 1)
SELECT antecedent, consequent, confidence, freq, freq / n AS support, confidence / (n_consequent / n) AS lift,
       (1 - n_consequent / n) / nullif(1 - confidence, 0) AS conviction
FROM ({association_rules_sql("FROM frequent", 0.005)}) JOIN shares USING (consequent)
WHERE NOT list_contains([left(token, 2) FOR token IN others], left(consequent, 2))
"""

SUPPORT_SWEEP = f"""
WITH frequent AS MATERIALIZED ({_MULTILINGUAL_SETS}),
rule_counts AS (
    SELECT list_sort(list_append(others, consequent)) AS items, count(*) AS n_rules
    FROM ({association_rules_sql("FROM frequent", 0.005)}) GROUP BY ALL
), thresholds AS (
    SELECT support_bp, ceil(support::DOUBLE * (SELECT count(*) FROM basket_lines)) AS needed
    FROM (VALUES (2, 0.0002), (5, 0.0005), (10, 0.001), (20, 0.002), (50, 0.005), (100, 0.01)) s(support_bp, support)
)
SELECT support_bp, len(items)::INTEGER AS n_items, count(*) AS n_itemsets,
       count(*) FILTER (list_unique([left(token, 2) FOR token IN items]) >= 2) AS n_cross_language,
       coalesce(sum(n_rules), 0)::BIGINT AS n_rules
FROM frequent LEFT JOIN rule_counts USING (items) JOIN thresholds ON freq >= needed GROUP BY ALL
"""

LANGUAGE_PAIR_ITEMSETS = f"""
SELECT scope[1] AS lang_a, scope[2] AS lang_b, {_ITEMSET_TEXT_COLUMNS}
FROM ({frequent_patterns_sql(f"SELECT *, tokens AS items FROM ({LANGUAGE_PAIR_BASKETS})", 0.0002, "[lang_a, lang_b]")})
"""

HEADING_SEQUENCES = f"""
SELECT array_to_string(items, chr(9)) AS headings, len(items)::INTEGER AS n_items, freq
FROM ({frequent_patterns_sql(ARTICLE_BASKETS, 0.00001, ordered=True)}) WHERE len(items) >= 2
"""

PRODUCTIVE_RULES = f"""
WITH frequent AS MATERIALIZED ({_SINGLE_LANGUAGE_SETS}),
every_rule AS MATERIALIZED ({association_rules_sql("FROM frequent", 0)}),
simpler AS (
    SELECT others, consequent, confidence FROM every_rule
    UNION ALL
    SELECT [], items[1], freq / (SELECT count(*) FROM last_revisions) FROM frequent WHERE len(items) = 1
)
SELECT r.antecedent, r.consequent, r.confidence, max(s.confidence) AS best_simpler_confidence
FROM every_rule r JOIN simpler s
    ON s.consequent = r.consequent AND len(s.others) < len(r.others) AND list_has_all(r.others, s.others)
WHERE r.confidence >= 0.001::DOUBLE
GROUP BY r.antecedent, r.consequent, r.confidence HAVING r.confidence > max(s.confidence)
"""


def _matching_antecedents_sql(baskets: str) -> str:
    """Build SQL that joins each basket to every antecedent it contains. Requires a ``mined`` CTE of rules."""
    return f"""
    SELECT b.* EXCLUDE (item), a.antecedent
    FROM (SELECT *, unnest(list_distinct(items)) AS item FROM ({baskets})) b
    JOIN (SELECT DISTINCT antecedent, others FROM mined) a ON a.others[1] = b.item AND list_has_all(b.items, a.others)
    """


def recommendations_sql(baskets: str, key: str) -> str:
    """Build SQL for the top three missing headings per basket, ranked by confidence of the single-language rules."""
    return f"""
    WITH mined AS MATERIALIZED ({association_rules_sql(_SINGLE_LANGUAGE_SETS, 0.001)})
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY max(confidence) DESC, consequent)::INTEGER AS rank,
           consequent AS heading, max(confidence) AS confidence
    FROM ({_matching_antecedents_sql(baskets)}) JOIN mined USING (antecedent)
    WHERE NOT list_contains(items, consequent)
    GROUP BY {key}, consequent QUALIFY rank <= 3
    """


RECOMMENDED_SECTIONS = recommendations_sql(ARTICLE_BASKETS, "page_id")

PLACED_RECOMMENDATIONS = f"""
WITH orders AS (SELECT items AS two, freq FROM ({frequent_patterns_sql(ARTICLE_BASKETS, 0.00001, ordered=True)})),
places AS (
    SELECT *, unnest(generate_series(0, len(items)))::INTEGER AS position
    FROM ({RECOMMENDED_SECTIONS}) JOIN ({ARTICLE_BASKETS}) USING (page_id)
), implied AS (
    SELECT page_id, rank, heading, position, items[position] AS after_heading,
           unnest([if(i <= position, [h, heading], [heading, h]) FOR h, i IN items]) AS two
    FROM places
)
SELECT page_id, rank, heading, position, after_heading FROM implied LEFT JOIN orders USING (two)
GROUP BY page_id, rank, heading, position, after_heading
QUALIFY row_number() OVER (PARTITION BY page_id, rank ORDER BY coalesce(sum(freq), 0) DESC, position DESC) = 1
"""

HOLDOUT_CHECK = f"""
WITH mined AS MATERIALIZED ({association_rules_sql(frequent_patterns_sql(f"{ARTICLE_BASKETS} WHERE page_id % 5 <> 0", 0.00001), 0.001)})
SELECT antecedent, consequent, confidence, count(page_id) AS test_covered,
       count(*) FILTER (list_contains(items, consequent)) AS test_hits,
       test_hits / nullif(test_covered, 0) AS test_confidence
FROM mined LEFT JOIN ({_matching_antecedents_sql(f"{ARTICLE_BASKETS} WHERE page_id % 5 = 0")}) USING (antecedent)
GROUP BY antecedent, consequent, confidence
"""
