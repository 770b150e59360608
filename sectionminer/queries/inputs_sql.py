"""DuckDB SQL fragments shared by the other ``*_sql`` modules. Each input table is a view of the same name.

Constants are deliberately hardcoded instead of imported, so that the SQL remains an independent check.
"""

SITE_COLUMNS = "enwiki, itwiki, dewiki, fawiki, nlwiki, frwiki, eswiki"
SITE_LIST = "['enwiki', 'itwiki', 'dewiki', 'fawiki', 'nlwiki', 'frwiki', 'eswiki']"

SITE_PAIRS = f"""
SELECT lang_a, lang_b
FROM unnest({SITE_LIST}) a(lang_a)
JOIN unnest({SITE_LIST}) b(lang_b) ON list_position({SITE_LIST}, lang_a) < list_position({SITE_LIST}, lang_b)
"""

BASE_STOP_LIST = "SELECT * FROM stop_headings WHERE NOT alignment_only"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    whitespace_pattern = r"[\pZ\t-\r\x1c-\x1f\x85]+"
    return f"regexp_replace({expr}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def uppercase_sql(expr: str) -> str:
    """Return SQL that uppercases ``expr``.

    DuckDB's case mapping is one-to-one, so the German sharp s and common ligatures are expanded first.
    """
    for char in "ßﬀﬁﬂ":
        expr = f"replace({expr}, '{char}', '{char.upper()}')"
    return f"upper({expr})"


def raw_headings_sql(text: str) -> str:
    """Return SQL that extracts the trimmed level-2 headings of ``text`` as a list."""
    return rf"[{trim_sql('h')} FOR h IN regexp_extract_all({text}, '(^|[^=])==([^=\n\r]+)==([^=]|$)', 2)]"


def sections_sql(text: str) -> str:
    """Return SQL that extracts the normalized level-2 headings of ``text`` as a list."""
    return f"[{uppercase_sql('s')} FOR s IN {raw_headings_sql(text)}]"


def strip_markup_sql(heading: str) -> str:
    """Return SQL that strips markup from ``heading`` and uppercases it."""
    for marker in ("[[", "]]", "''''", "{{", "}}"):
        heading = f"replace({heading}, '{marker}', '')"
    return uppercase_sql(heading)


def cleaned_headings_sql(pages: str) -> str:
    """Return SQL that splits and cleans each page's tab-separated ``sections`` into an ``items`` list."""
    return f"""
    SELECT *, coalesce(list_filter(cleaned, lambda h, i:
        i = list_position(cleaned, h)
        AND NOT regexp_full_match(h, 'REFERENCES|EXTERNAL LINKS|SEE ALSO|[A-Z]|19[0-9][0-9]|200[0-9]|201[0-7]')
    ), []) AS items
    FROM (
        SELECT *, [{strip_markup_sql("h")} FOR h IN string_split({trim_sql("sections")}, chr(9))] AS cleaned
        FROM ({pages})
    )
    """


def unpivot_titles_sql(links: str) -> str:
    """Return SQL that unpivots a wide link table to long format."""
    return f"SELECT entity_id, lang, title FROM ({links}) UNPIVOT (title FOR lang IN ({SITE_COLUMNS}))"


def section_rows_sql(
    articles: str = "FROM article_sections",
    links: str = "FROM entity_links",
    stop: str = "FROM stop_headings",
) -> str:
    """Return SQL for one row per heading occurrence in the linked articles, excluding headings in ``stop``."""
    return f"""
    SELECT entity_id, lang, heading
    FROM (
        SELECT t.entity_id, t.lang, unnest(a.sections) AS heading
        FROM ({articles}) a JOIN ({unpivot_titles_sql(links)}) t ON a.origin = t.lang AND a.title = t.title
    ) r
    ANTI JOIN ({stop}) s ON s.origin = r.lang AND s.heading = r.heading
    WHERE heading IS NOT NULL
    """


def multilingual_baskets_sql(section_rows: str) -> str:
    """Return SQL that collects the sorted tokens of each entity with headings in at least two sites."""
    return f"""
    SELECT entity_id, list_sort(list(lang || ':' || heading)) AS tokens
    FROM ({section_rows}) GROUP BY entity_id HAVING count(DISTINCT lang) >= 2
    """


def pair_sides_sql(section_rows: str) -> str:
    """Return SQL for both sites' distinct headings per language pair and entity, plus the pair's entity count ``n``."""
    return f"""
    WITH sides AS (SELECT entity_id, lang, list(DISTINCT heading) AS side FROM ({section_rows}) GROUP BY ALL)
    SELECT lang_a, lang_b, a.entity_id, a.side AS side_a, b.side AS side_b,
           count(*) OVER (PARTITION BY lang_a, lang_b) AS n
    FROM ({SITE_PAIRS}) JOIN sides a ON a.lang = lang_a JOIN sides b ON b.lang = lang_b AND b.entity_id = a.entity_id
    """


def pair_counts_sql(section_rows: str) -> str:
    """Return SQL that counts co-occurring cross-language heading pairs and flags those meeting the minimum support."""
    return f"""
    SELECT lang_a, lang_b, heading_a, heading_b, n, count(*) AS freq, count(*) >= ceil(0.0002::DOUBLE * n) AS is_match
    FROM (SELECT *, unnest(side_b) AS heading_b FROM (
        SELECT *, unnest(side_a) AS heading_a FROM ({pair_sides_sql(section_rows)})
    ))
    GROUP BY lang_a, lang_b, heading_a, heading_b, n
    """


def matches_sql(section_rows: str) -> str:
    """Return SQL that selects the frequent cross-language heading pairs."""
    return f"SELECT lang_a, lang_b, heading_a, heading_b, freq FROM ({pair_counts_sql(section_rows)}) WHERE is_match"


def frequent_patterns_sql(
    baskets: str, min_support: float, scope: str = "0", ordered: bool = False
) -> str:
    """Return SQL that mines frequent itemsets (sequences if ``ordered``) level-wise from ``items``, per ``scope``."""
    items_expr = "items" if ordered else "list_sort(list_distinct(items))"
    return f"""
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT {scope} AS scope, row_number() OVER () AS id, {items_expr} AS members,
               greatest(5, ceil({min_support}::DOUBLE * count(*) OVER (PARTITION BY {scope}))) AS needed
        FROM ({baskets})
    ), singles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY scope, item) AS freq
        FROM (SELECT scope, id, needed, unnest(members) AS item, generate_subscripts(members, 1) AS place FROM numbered)
        QUALIFY freq >= needed
    ), grown AS (
        SELECT scope, id, [item] AS items, place, freq FROM singles
        UNION ALL
        SELECT g.scope, g.id, list_append(g.items, s.item), s.place,
               count(*) OVER (PARTITION BY g.scope, g.items, s.item) AS grown_freq
        FROM grown g JOIN singles s ON s.id = g.id AND s.place > g.place
        QUALIFY grown_freq >= s.needed
    )
    SELECT DISTINCT scope, items, freq FROM grown
    """


def association_rules_sql(itemsets: str, min_confidence: float) -> str:
    """Return SQL for single-consequent association rules, with the antecedent as text and as the list ``others``."""
    return f"""
    WITH sets AS MATERIALIZED ({itemsets})
    SELECT array_to_string(a.items, chr(9)) AS antecedent, consequent, s.freq / a.freq AS confidence,
           a.items AS others, s.freq, s.scope
    FROM (SELECT *, unnest(items) AS consequent FROM sets) s
    JOIN sets a ON a.scope = s.scope AND a.items = [item FOR item IN s.items IF item <> consequent]
    WHERE s.freq / a.freq >= {min_confidence}::DOUBLE
    """


ENTITY_BASKETS = r"""
SELECT line_no,
       [f FOR f IN string_split(regexp_replace(raw_line, '^[\x00- ]+|[\x00- ]+$', '', 'g'), chr(9)) IF f <> ''] AS items
FROM basket_lines
"""

CLEANED_HEADINGS = cleaned_headings_sql("FROM last_revisions")
ARTICLE_BASKETS = (
    f"SELECT page_id, [h FOR h IN items IF h <> ''] AS items FROM ({CLEANED_HEADINGS})"
)

LATEST_REVISIONS = """
SELECT * FROM article_revisions WHERE text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY origin, page_id ORDER BY edited_at DESC, revision_id DESC) = 1
"""
