"""Pair the texts of aligned sections across languages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, length, struct

from sectionminer.functions.headings import extract_sections
from sectionminer.operators.alignment import MATCH_KEY, matched_headings
from sectionminer.runtime import checkpoint, prepare_lookup_table


def pair_section_texts(
    articles: DataFrame, titles: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the section texts ``text_a`` and ``text_b`` for each dictionary match and entity with both headings.

    If several sections share a heading, the longest is kept, with ties broken by code point order. Sections whose
    heading is not in the dictionary are filtered out before any text is shuffled.
    """
    matches = prepare_lookup_table(dictionary.select(*MATCH_KEY))
    sections = articles.select(
        col("origin").alias("lang"), "title", inline(extract_sections(col("text")))
    )
    matched_sections = sections.join(
        prepare_lookup_table(matched_headings(matches)),
        ["lang", "heading"],
        "left_semi",
    )
    longest_text = F.min(struct(-length("text"), "text"))["text"]
    linked = matched_sections.join(
        prepare_lookup_table(titles.distinct()), ["lang", "title"]
    )
    texts = checkpoint(linked.groupBy("entity_id", "lang", "heading").agg(longest_text))
    side_a, side_b = (
        texts.toDF("entity_id", f"lang_{side}", f"heading_{side}", f"text_{side}")
        for side in "ab"
    )
    paired = side_a.join(matches, ["lang_a", "heading_a"]).join(
        side_b, ["entity_id", "lang_b", "heading_b"]
    )
    return paired.select("entity_id", *MATCH_KEY, "text_a", "text_b")
