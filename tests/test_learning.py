"""Test each model's invariants on edge-case and empty tables, and its quality on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from sectionminer.learning.embeddings import nearest_neighbours
from sectionminer.learning.topics import fit_topic_model
from sectionminer.learning.vocabulary import filter_to_vocabulary
from sectionminer.queries import baskets_sql, inputs_sql, models
from sectionminer.queries.inputs import load_entity_baskets
from tests import brute_force
from tests.corpus import make_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    create_baskets_df,
    create_df,
    read_basket_tokens,
    collect_rows,
    run_duckdb_query,
    read_table_rows,
    write_tables,
)


@pytest.fixture(params=["odd_data", "medium_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def count_vocabulary_tokens(data_dir: str) -> dict[str, int]:
    counts = Counter(
        token for basket in read_basket_tokens(data_dir).values() for token in basket
    )
    return {token: count for token, count in counts.items() if count > 10}


def brute_force_nearest_neighbours(
    vectors: dict[str, tuple], limit: int
) -> list[tuple]:
    """Return each token's nearest neighbours in every other language, using pairwise cosine similarity."""
    unit_vectors = {
        token: np.array(vector) / (np.linalg.norm(vector) or 1)
        for token, vector in vectors.items()
    }
    neighbours = []
    for token, unit_vector in unit_vectors.items():
        for lang in {other[:2] for other in unit_vectors} - {token[:2]}:
            ranked = sorted(
                (-float(unit_vector @ unit_vectors[other]), other)
                for other in unit_vectors
                if other[:2] == lang
            )
            neighbours += [
                (token, lang, rank + 1, other, -cosine)
                for rank, (cosine, other) in enumerate(ranked[:limit])
            ]
    return neighbours


def test_classifier_meets_auc_threshold_on_held_out_labels(spark, large_data):
    scores = {
        label_id: score
        for label_id, score, _ in collect_rows(
            models.heading_match_classifier(spark, large_data)
        )
    }
    entity_counts = Counter(
        row[1:]
        for row in set(run_duckdb_query(large_data, baskets_sql.CLEAN_SECTION_ROWS))
    )
    labels = read_table_rows(large_data, "heading_labels")
    frequent_pair_scores = [
        (scores[label_id], is_match)
        for label_id, lang_a, heading_a, lang_b, heading_b, is_match, held_out in labels
        if held_out
        and min(entity_counts[lang_a, heading_a], entity_counts[lang_b, heading_b])
        >= 20
    ]
    assert len(frequent_pair_scores) >= 200
    assert brute_force.area_under_roc(frequent_pair_scores) >= 0.88


def test_held_out_labels_do_not_leak_into_scores(spark, odd_data, tmp_path):
    tables = make_edge_case_tables()
    labels = tables["heading_labels"]
    tables["heading_labels"] = [
        (*label[:5], not label[5], True) if label[6] else label for label in labels
    ]
    predictions = collect_rows(models.heading_match_classifier(spark, odd_data))
    assert_same_rows(
        models.heading_match_classifier(spark, write_tables(tmp_path, **tables)),
        predictions,
    )

    assert sorted(label_id for label_id, _, _ in predictions) == [
        label[0] for label in labels if label[-1]
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, score, predicted in predictions
    )
    assert (
        len(
            {
                score
                for label_id, score, _ in predictions
                if labels[label_id][2] == "NEVER SEEN"
            }
        )
        == 1
    )


def test_classifier_raises_without_labels(spark, empty_data):
    with pytest.raises(ValueError, match="no labelled"):
        models.heading_match_classifier(spark, empty_data)


def test_blocked_neighbour_search_is_exact_with_ties_and_zero_vectors(spark):
    base_vectors = [(1, 0), (2, 0), (0, 0), (3, 4), (-1, 0), (0, 1), (1, 0)]
    names = ["a", "b", "c", "d", "e", "Ａ", "\U0001f3b2"]
    vectors = {
        f"{lang}:{name}": base_vectors[i]
        for lang in ("en", "it")
        for i, name in enumerate(names)
    }
    vectors["x"] = (0, -1)
    neighbours_df = nearest_neighbours(
        create_df(spark, vectors.items(), "token string, vector array<float>"),
        4,
        block_tokens=3,
    )
    assert_same_rows(neighbours_df, brute_force_nearest_neighbours(vectors, 4))


def test_neighbours_match_stored_vectors_and_meet_recall_threshold(
    spark, data_dir, output
):
    neighbours = collect_rows(
        models.heading_embedding_neighbours(spark, data_dir, output)
    )
    vectors = dict(
        collect_rows(spark.read.parquet(f"{output}/vectors").select("token", "vector"))
    )
    counts = count_vocabulary_tokens(data_dir)
    assert vectors.keys() == counts.keys()
    assert_same_rows(
        [(*row[:3], row[4]) for row in neighbours],
        [(*row[:3], row[4]) for row in brute_force_nearest_neighbours(vectors, 10)],
    )

    labels = read_table_rows(data_dir, "heading_labels")
    matches = {
        (f"{label[1]}:{label[2]}", f"{label[3]}:{label[4]}")
        for label in labels
        if label[5]
    }
    matches = {
        match for match in matches if all(counts.get(token, 0) >= 50 for token in match)
    }
    n_found = len(
        matches & {(token, neighbour) for token, _, _, neighbour, _ in neighbours}
    )
    assert collect_rows(spark.read.parquet(f"{output}/match_recall").drop("share")) == [
        (len(matches), n_found)
    ]
    assert n_found >= 0.5 * len(matches)


def test_recommender_returns_top_five_and_beats_popularity_baseline(
    spark, data_dir, output
):
    recommendations = defaultdict(list)
    for page_id, *recommendation in sorted(
        collect_rows(models.learned_section_recommender(spark, data_dir, output))
    ):
        recommendations[page_id].append(recommendation)
    outlines = dict(run_duckdb_query(data_dir, inputs_sql.ARTICLE_BASKETS))
    train_counts = Counter(
        heading
        for page_id, outline in outlines.items()
        if page_id % 5
        for heading in outline
    )
    popular_headings = sorted(
        train_counts, key=lambda heading: (-train_counts[heading], heading)
    )
    test_outlines = {
        page_id: outline
        for page_id, outline in outlines.items()
        if page_id % 5 == 0 and len(outline) > 1
    }
    assert recommendations.keys() == test_outlines.keys()

    hits = {"model": 0, "baseline": 0}
    for page_id, (*observed, held_out) in test_outlines.items():
        ranks, headings, scores = zip(*recommendations[page_id], strict=True)
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(headings) & (train_counts.keys() - observed)) == 5
        assert list(scores) == sorted(scores, reverse=True)
        hits["model"] += held_out in headings
        hits["baseline"] += (
            held_out
            in [
                heading
                for heading in popular_headings[: len(observed) + 5]
                if heading not in observed
            ][:5]
        )
    assert (
        dict(
            collect_rows(
                spark.read.parquet(f"{output}/hit_rates").select("method", "n_hits")
            )
        )
        == hits
    )
    if len(test_outlines) >= 500:
        assert hits["model"] >= 1.25 * hits["baseline"]


def test_held_out_headings_do_not_leak_into_recommendations(spark, tmp_path_factory):
    def get_recommendations(held_out):
        pages = [
            (
                page_id,
                f"life\tworks {page_id % 3}\t{'end' if page_id % 5 else held_out}",
            )
            for page_id in range(30)
        ]
        tables_dir = write_tables(tmp_path_factory.mktemp("data"), last_revisions=pages)
        return collect_rows(models.learned_section_recommender(spark, tables_dir))

    recommendations = get_recommendations("end")
    assert_same_rows(get_recommendations("surprise"), recommendations)
    assert Counter(page_id for page_id, *_ in recommendations) == dict.fromkeys(
        range(0, 30, 5), 3
    )


def test_cluster_distances_match_centroids_and_beat_single_cluster_baseline(
    spark, data_dir, output
):
    assignments = sorted(collect_rows(models.outline_clusters(spark, data_dir, output)))
    vocabulary = sorted(count_vocabulary_tokens(data_dir))
    baskets = {
        line_no: tokens
        for line_no, basket in read_basket_tokens(data_dir).items()
        if (tokens := basket & set(vocabulary))
    }
    assert [line_no for line_no, _, _ in assignments] == sorted(baskets)
    assert len(
        {(baskets[line_no], cluster) for line_no, cluster, _ in assignments}
    ) == len(set(baskets.values()))

    sorted_baskets = [baskets[line_no] for line_no in sorted(baskets)]
    vectors = np.array(
        [
            [(token in basket) / math.sqrt(len(basket)) for token in vocabulary]
            for basket in sorted_baskets
        ]
    )
    clusters = np.array([row[1] for row in assignments])
    distances = np.array([row[2] for row in assignments])
    stored_clusters = spark.read.parquet(output).collect()
    assert {row.cluster_id: row.size for row in stored_clusters} == Counter(
        clusters.tolist()
    )
    for cluster_id, _, stored_centroid in stored_clusters:
        mask = clusters == cluster_id
        centroid = vectors[mask].mean(axis=0)
        assert 0 <= cluster_id < 20
        assert [stored_centroid.get(token, 0) for token in vocabulary] == pytest.approx(
            centroid
        )
        assert distances[mask] == pytest.approx(
            ((vectors[mask] - centroid) ** 2).sum(axis=1)
        )
    if len(assignments) >= 1000:
        assert distances.sum() <= 0.88 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_weights_sum_to_one_per_basket_and_per_topic(spark, data_dir, output):
    mixtures_df = models.multilingual_heading_topics(spark, data_dir, output)
    line_numbers = [
        line_no for line_no, basket in read_basket_tokens(data_dir).items() if basket
    ]
    assert_same_rows(
        mixtures_df.groupBy("line_no").sum("weight"),
        [(line_no, 1.0) for line_no in line_numbers],
    )
    topic_totals_df = spark.read.parquet(output).groupBy("topic").sum("weight")
    assert_same_rows(
        topic_totals_df, [(topic, 1.0) for topic in range(20) if line_numbers]
    )


def test_topic_model_beats_frequency_baseline_on_held_out_headings(spark, medium_data):
    train_df = filter_to_vocabulary(
        load_entity_baskets(spark, medium_data).where("line_no % 5 <> 0")
    )
    topics = (
        fit_topic_model(train_df)
        .tokens.toPandas()
        .pivot(index="token", columns="topic", values="weight")
    )
    counts = Counter(token for _, items in collect_rows(train_df) for token in items)

    log_likelihood_ratios = []
    for line_no, basket in read_basket_tokens(medium_data).items():
        tokens = sorted(basket & counts.keys())
        if line_no % 5 == 0 and len(tokens) > 2:
            held_out = tokens.pop(line_no % len(tokens))
            weights = topics.loc[tokens].to_numpy()
            mixture = (weights / weights.sum(axis=1, keepdims=True)).mean(axis=0)
            log_likelihood_ratios.append(
                math.log(
                    mixture
                    @ topics.loc[held_out].to_numpy()
                    / (counts[held_out] / counts.total())
                )
            )
    assert math.exp(np.mean(log_likelihood_ratios)) > 1.5


def test_topic_model_recovers_synthetic_heading_groups(spark):
    rng = np.random.default_rng(1)
    groups = [
        [f"{lang}:{category} {i}" for lang in ("en", "it") for i in range(4)]
        for category in ("film", "town")
    ]
    baskets = [rng.choice(groups[i % 2], 5, replace=False).tolist() for i in range(600)]
    _, mixtures_df = fit_topic_model(create_baskets_df(spark, baskets), n_topics=2)
    dominant_topic_counts = Counter(
        (basket_id % 2, topic)
        for basket_id, topic, _ in collect_rows(mixtures_df.where("weight > 0.75"))
    )
    assert sorted(dominant_topic_counts.items()) in (
        [((0, 0), 300), ((1, 1), 300)],
        [((0, 1), 300), ((1, 0), 300)],
    )
