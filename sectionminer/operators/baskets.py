"""Build baskets (an ``items`` array per article or entity) and compute item counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    explode,
    inline,
    posexplode,
    size,
    sort_array,
)

from sectionminer.defaults import MIN_LANGUAGES, SINGLE_LANGUAGE_STOP_HEADINGS, SITES
from sectionminer.functions.headings import (
    strip_markup,
    trim_white_space,
    extract_raw_headings,
)
from sectionminer.functions.records import prevent_pushdown
from sectionminer.functions.sites import LANG_PAIR_COLUMNS, site_pairs_within
from sectionminer.functions.tokens import (
    distinct_items,
    item_site,
    line_items,
    qualify_item,
    split_items,
)
from sectionminer.operators.ranking import rank_by_count
from sectionminer.operators.sections import (
    build_linked_section_rows,
    select_language_pair,
)
from sectionminer.operators.stop_lists import get_base_stop_list, drop_stop_sections


def get_basket_key_columns(baskets: DataFrame) -> list[str]:
    """Return the key columns of a basket: every column except ``items``."""
    key_columns = [name for name in baskets.columns if name != "items"]
    if not key_columns:
        raise ValueError("The baskets need a column that identifies them.")
    return key_columns


def parse_baskets(lines: DataFrame, distinct: bool = True) -> DataFrame:
    """Parse ``raw_line`` into an ``items`` array and drop the raw column."""
    return lines.select(
        "*", prevent_pushdown(line_items("raw_line", distinct)).alias("items")
    ).drop("raw_line")


def split_fields(lines: DataFrame) -> DataFrame:
    """Replace ``raw_line`` with its fields as ``items``, preserving whitespace, empty fields and duplicates."""
    return lines.withColumn("items", split_items("raw_line", strip=False)).drop(
        "raw_line"
    )


def build_single_language_baskets(
    last_revisions: DataFrame, stop_list: Sequence[str] = SINGLE_LANGUAGE_STOP_HEADINGS
) -> DataFrame:
    """Replace the raw tab-separated headings in ``sections`` with cleaned ``items`` in first-seen order.

    Removes markup, stop headings and duplicates. Individual headings are not trimmed. Null sections produce an empty
    basket.
    """
    # No markup marker contains a tab, so cleaning the whole line once is equivalent to cleaning each heading.
    headings = split_items(strip_markup(trim_white_space("sections")), strip=False)
    items = prevent_pushdown(coalesce(distinct_items(headings), array())).alias("items")
    return drop_stop_sections(
        last_revisions.select("*", items).drop("sections"), stop_list
    )


def drop_empty_heading(baskets: DataFrame) -> DataFrame:
    """Remove the empty heading from each basket, since it is not useful for mining."""
    return baskets.withColumn("items", array_remove("items", ""))


def build_site_baskets(articles: DataFrame, stop_headings: DataFrame) -> DataFrame:
    """Replace each article's ``text`` with single-language ``items``, excluding its site's base stop list.

    The single-language stop list also applies to every site. Duplicate articles with identical headings produce one
    basket.
    """
    raw_headings = (
        articles.withColumn("sections", extract_raw_headings("text"))
        .drop("text")
        .distinct()
    )
    stop_lists = (
        get_base_stop_list(stop_headings)
        .groupBy("origin")
        .agg(collect_list("heading").alias("listed"))
    )
    baskets = drop_empty_heading(build_single_language_baskets(raw_headings)).join(
        stop_lists, "origin", "left"
    )
    return baskets.withColumn(
        "items", array_except("items", coalesce("listed", array()))
    ).drop("listed")


def collect_entity_tokens(
    section_rows: DataFrame, distinct: bool = False, min_langs: int = MIN_LANGUAGES
) -> DataFrame:
    """Collect sorted tokens into ``items`` for each entity with headings in ``min_langs`` or more sites (``langs``)."""
    collect_fn = collect_set if distinct else collect_list
    entities = section_rows.groupBy("entity_id").agg(
        sort_array(collect_fn(qualify_item("lang", "heading"))).alias("items"),
        collect_set("lang").alias("langs"),
    )
    return entities.filter(size("langs") >= min_langs)


def build_multilingual_baskets(
    article_sections: DataFrame,
    links: DataFrame,
    stop_headings: DataFrame,
    sites: Sequence[str] = SITES,
    min_langs: int = MIN_LANGUAGES,
) -> DataFrame:
    """Build one basket per entity with headings in at least ``min_langs`` sites after applying the base stop list.

    ``items`` contains the sorted tokens, including duplicates.
    """
    section_rows = build_linked_section_rows(
        article_sections, links, get_base_stop_list(stop_headings), sites
    )
    return collect_entity_tokens(section_rows, min_langs=min_langs).drop("langs")


def build_language_pair_baskets(
    section_rows: DataFrame, sites: Sequence[str] = SITES
) -> DataFrame:
    """For each site pair, build a basket of the pair's sorted, distinct tokens per entity with headings in both."""
    pair_items = F.filter(
        "items", lambda token: item_site(token).isin(col("lang_a"), col("lang_b"))
    )
    pairs = collect_entity_tokens(section_rows, distinct=True).select(
        "*", inline(site_pairs_within("langs", sites))
    )
    return pairs.select(*LANG_PAIR_COLUMNS, "entity_id", pair_items.alias("items"))


def build_baskets_for_pair(
    section_rows: DataFrame, lang_a: str, lang_b: str
) -> DataFrame:
    """Build the baskets for a single language pair."""
    return build_language_pair_baskets(
        select_language_pair(section_rows, lang_a, lang_b), (lang_a, lang_b)
    ).drop(*LANG_PAIR_COLUMNS)


def count_items(baskets: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``token``, including duplicates within a basket."""
    return (
        baskets.select(explode("items").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("occurrences"))
    )


def count_items_and_baskets(baskets: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each ``token`` and the baskets that contain it. Supports streaming input."""
    # Append each basket's distinct items to its items, so both counts are plain sums and no basket ID is needed.
    exploded_items = posexplode(concat("items", distinct_items("items"))).alias(
        "position", "token"
    )
    is_occurrence = col("position") < col("n_items")
    return (
        baskets.select(size("items").alias("n_items"), exploded_items)
        .groupBy("token")
        .agg(
            count_if(is_occurrence).alias("occurrences"),
            count_if(~is_occurrence).alias("n_baskets"),
        )
    )


def rank_items(item_counts: DataFrame) -> DataFrame:
    """Sort tokens by ``occurrences`` descending and add a ``rank`` column. Ties get the same rank."""
    return rank_by_count(item_counts, "occurrences").orderBy(
        desc("occurrences"), "token"
    )


def compute_section_stats(baskets: DataFrame) -> DataFrame:
    """Rank tokens by occurrence count."""
    return rank_items(count_items(baskets))
