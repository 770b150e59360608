"""Queries that train a model, save the model or its outputs, and return its predictions."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, size

from sectionminer.learning.clusters import cluster_outlines
from sectionminer.learning.embeddings import (
    train_embeddings,
    match_recall,
    nearest_neighbours,
)
from sectionminer.learning.match_classifier import (
    add_pair_features,
    score_pairs,
    train_classifier,
)
from sectionminer.learning.next_section import (
    NextSectionModel,
    hold_out_last_heading,
    compute_hit_rates,
)
from sectionminer.learning.topics import fit_topic_model, topic_labels
from sectionminer.learning.vocabulary import filter_to_vocabulary
from sectionminer.queries.inputs import (
    load_article_baskets,
    load_entity_baskets,
    load_entity_headings,
    load,
    resolve_output_folder,
    split_train_test,
)
from sectionminer.runtime import checkpoint
from sectionminer.sources.tables import materialize_table, write_table


def heading_match_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier to detect translated heading pairs, save it to ``output``, and score the held-out pairs."""
    output = resolve_output_folder(spark, output, "match_classifier")
    features_df = checkpoint(
        add_pair_features(
            load(spark, data_dir, "heading_labels"),
            load_entity_headings(spark, data_dir),
        )
    )
    train_classifier(features_df.filter(~col("held_out"))).save(output)
    return score_pairs(
        LogisticRegressionModel.load(output),
        features_df.filter("held_out").select("label_id", "features"),
    )


def heading_embedding_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train multilingual heading embeddings and return each heading's nearest neighbours in every other language.

    Writes the ``vectors`` and ``match_recall`` (recall on the labelled matches) tables under ``output``.
    """
    output = resolve_output_folder(spark, output, "heading_embeddings")
    vectors = materialize_table(
        train_embeddings(filter_to_vocabulary(load_entity_baskets(spark, data_dir))),
        f"{output}/vectors",
    )
    neighbours = checkpoint(nearest_neighbours(vectors))
    write_table(
        match_recall(neighbours, vectors, load(spark, data_dir, "heading_labels")),
        f"{output}/match_recall",
    )
    return neighbours


def learned_section_recommender(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a next-section model and recommend five headings per test article, with its last heading held out.

    Writes the ``model`` and the ``hit_rates`` of both the model and a popularity baseline under ``output``.
    """
    output = resolve_output_folder(spark, output, "section_recommender")
    train_df, test_df = split_train_test(
        checkpoint(load_article_baskets(spark, data_dir))
    )
    NextSectionModel.train(train_df).save(f"{output}/model")
    model = NextSectionModel.load(spark, f"{output}/model")

    holdout_df = hold_out_last_heading(test_df)
    input_df = holdout_df.drop("hidden")
    recommendations = checkpoint(model.recommend(input_df))
    write_table(
        compute_hit_rates(
            holdout_df, model=recommendations, baseline=model.most_popular(input_df)
        ),
        f"{output}/hit_rates",
    )
    return recommendations


def outline_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign entities to 20 clusters by outline and write each cluster's size and centroid to ``output``."""
    output = resolve_output_folder(spark, output, "outline_clusters")
    assignments, clusters = cluster_outlines(
        filter_to_vocabulary(load_entity_baskets(spark, data_dir))
    )
    write_table(clusters, output)
    return assignments


def multilingual_heading_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a 20-topic model and return each entity's topic weights, labelling each topic with its top headings.

    Writes the weight of every heading in every topic to ``output``.
    """
    output = resolve_output_folder(spark, output, "heading_topics")
    baskets = load_entity_baskets(spark, data_dir)
    token_weights, topic_distributions = fit_topic_model(
        filter_to_vocabulary(baskets), described=baskets.filter(size("items") > 0)
    )
    # Safe to broadcast: there is only one row per topic.
    labels = broadcast(topic_labels(materialize_table(token_weights, output)))
    return (
        topic_distributions.join(labels, "topic", "left")
        .select("line_no", "topic", "weight", "label")
        .fillna("")
    )
