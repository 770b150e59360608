"""Check that every query with reference SQL returns the same rows as that SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from sectionminer.queries import (
    alignment,
    alignment_sql,
    audits,
    audits_sql,
    baskets,
    baskets_sql,
    dumps,
    dumps_sql,
    mining,
    mining_sql,
    revisions,
    revisions_sql,
    streams,
    streams_sql,
)
from sectionminer.runtime import run_concurrently
from tests.helpers import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    dumps.read_page_dump: dumps_sql.PAGE_CATALOGUE,
    dumps.read_entity_sitelinks: dumps_sql.SITELINKS,
    dumps.import_articles: dumps_sql.IMPORTED_ARTICLES,
    dumps.import_entity_links: dumps_sql.IMPORTED_LINKS,
    dumps.page_dump_report: dumps_sql.PAGE_STATUS_COUNTS,
    dumps.entity_dump_report: dumps_sql.ENTITY_STATUS_COUNTS,
    dumps.resolve_redirected_links: dumps_sql.RESOLVED_LINKS,
    dumps.dumps_to_baskets_resumable: dumps_sql.BASKETS_FROM_DUMPS,
    dumps.dumps_to_multilingual_rules: dumps_sql.RULES_FROM_DUMPS,
    dumps.dumps_to_alignment: dumps_sql.MATCHES_FROM_DUMPS,
    dumps.dumps_to_site_rules: dumps_sql.SITE_RULES,
    dumps.redirect_aware_alignment: dumps_sql.MATCH_CHANGES_BY_REDIRECTS,
    dumps.aligned_section_texts: dumps_sql.PAIRED_SECTION_TEXTS,
    revisions.article_tables_to_pair_alignment: revisions_sql.PAIR_MATCHES_WITH_EXAMPLES,
    revisions.merge_language_sections: revisions_sql.MERGED_SECTIONS,
    revisions.extract_adjacent_headings: revisions_sql.ADJACENT_SECTIONS,
    revisions.build_last_revisions: revisions_sql.LAST_RAW_SECTIONS,
    revisions.heading_renames: revisions_sql.HEADING_RENAMES,
    revisions.upsert_article_sections: revisions_sql.UPDATED_SECTIONS,
    revisions.upsert_entity_links: revisions_sql.UPDATED_LINKS,
    revisions.refresh_alignment: revisions_sql.MATCH_CHANGES,
    baskets.unpivot_titles: baskets_sql.TITLES,
    baskets.link_articles: baskets_sql.LINKED_ARTICLES,
    baskets.entity_sections: baskets_sql.ENTITY_SECTIONS,
    baskets.clean_section_rows: baskets_sql.CLEAN_SECTION_ROWS,
    baskets.multilingual_baskets: baskets_sql.MULTILINGUAL_BASKETS,
    baskets.language_pair_baskets: baskets_sql.LANGUAGE_PAIR_BASKETS,
    baskets.single_language_baskets: baskets_sql.SINGLE_LANGUAGE_BASKETS,
    baskets.section_stats: baskets_sql.TOKEN_RANKS,
    baskets.prune_rare_tokens: baskets_sql.PRUNED_BASKETS,
    baskets.prune_until_stable: baskets_sql.STABLE_BASKETS,
    baskets.prune_cutoff_sweep: baskets_sql.CUTOFF_SWEEP,
    mining.multilingual_itemsets: mining_sql.MULTILINGUAL_ITEMSETS,
    mining.multilingual_rules: mining_sql.MULTILINGUAL_RULES,
    mining.pruned_multilingual_rules: mining_sql.PRUNED_RULES,
    mining.ranked_cross_language_pairs: mining_sql.RANKED_CROSS_LANGUAGE_PAIRS,
    mining.closed_and_maximal_itemsets: mining_sql.CLOSED_ITEMSETS,
    mining.cross_language_rule_measures: mining_sql.CROSS_LANGUAGE_RULE_MEASURES,
    mining.itemset_support_sweep: mining_sql.SUPPORT_SWEEP,
    mining.language_pair_itemsets: mining_sql.LANGUAGE_PAIR_ITEMSETS,
    mining.single_language_itemsets: mining_sql.SINGLE_LANGUAGE_ITEMSETS,
    mining.single_language_rules: mining_sql.SINGLE_LANGUAGE_RULES,
    mining.productive_rules: mining_sql.PRODUCTIVE_RULES,
    mining.recommend_sections: mining_sql.RECOMMENDED_SECTIONS,
    mining.rule_holdout_check: mining_sql.HOLDOUT_CHECK,
    mining.frequent_heading_sequences: mining_sql.HEADING_SEQUENCES,
    mining.place_recommended_sections: mining_sql.PLACED_RECOMMENDATIONS,
    alignment.align_sections: alignment_sql.MATCHES,
    alignment.all_pair_matches: alignment_sql.ALL_PAIR_MATCHES,
    alignment.same_language_pair_matches: alignment_sql.SAME_LANGUAGE_MATCHES,
    alignment.alignment_scores: alignment_sql.MATCH_SCORES,
    alignment.top_heading_translations: alignment_sql.TOP_TRANSLATIONS,
    alignment.mutual_best_matches: alignment_sql.MUTUAL_BEST_MATCHES,
    alignment.heading_translation_probabilities: alignment_sql.TRANSLATION_PROBABILITIES,
    alignment.pivot_translations: alignment_sql.PIVOT_TRANSLATIONS,
    alignment.missing_sections_across_languages: alignment_sql.MISSING_SECTIONS,
    alignment.heading_concept_clusters: alignment_sql.CONCEPT_CLUSTERS,
    alignment.alignment_accuracy: alignment_sql.ALIGNMENT_ACCURACY,
    audits.link_coverage: audits_sql.LINK_COVERAGE,
    audits.language_pair_overlap: audits_sql.LANGUAGE_PAIR_OVERLAP,
    audits.stop_list_candidates: audits_sql.STOP_LIST_CANDIDATES,
    audits.stop_list_impact: audits_sql.STOP_LIST_IMPACT,
    audits.conflicting_entity_groups: audits_sql.CONFLICTING_ENTITIES,
    streams.stream_import_sections: streams_sql.DISTINCT_IMPORTED_SECTIONS,
    streams.stream_current_sections: streams_sql.CURRENT_SECTIONS,
    streams.stream_daily_heading_counts: streams_sql.DAILY_HEADING_COUNTS,
    streams.stream_recommend_sections: streams_sql.REVISION_RECOMMENDATIONS,
    streams.stream_section_stats: streams_sql.TOKEN_COUNTS,
    streams.stream_cross_language_pairs: streams_sql.CROSS_LANGUAGE_PAIRS,
    streams.stream_entity_baskets: streams_sql.DISTINCT_ENTITY_BASKETS,
}

# Together, these queries cover every join that broadcasts its small side only after a size check.
SIZE_CHECKED_QUERIES = [
    alignment.pivot_translations,
    alignment.missing_sections_across_languages,
    baskets.prune_until_stable,
    baskets.prune_cutoff_sweep,
    baskets.section_stats,
    mining.recommend_sections,
    revisions.refresh_alignment,
    alignment.heading_translation_probabilities,
    streams.stream_entity_baskets,
]


def check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_same_rows(
        result_df,
        run_duckdb_query(data_dir, REFERENCE_SQL[query], result_df.columns),
        label=data_dir,
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, query, small_data, odd_data, empty_data):
    run_concurrently(
        spark,
        *(
            partial(check, spark, query, data_dir)
            for data_dir in (small_data, odd_data, empty_data)
        )
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_reference_sql_returns_rows_on_edge_case_data(query, odd_data):
    assert run_duckdb_query(odd_data, REFERENCE_SQL[query])


def test_queries_match_reference_sql_with_broadcasts_disabled(
    spark, odd_data, without_broadcasts
):
    run_concurrently(
        spark,
        *(partial(check, spark, query, odd_data) for query in SIZE_CHECKED_QUERIES)
    )
