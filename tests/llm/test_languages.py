import zlib
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from sectionminer.llm import queries
from sectionminer.llm.languages import (
    identify_languages,
    filter_known_languages,
    build_language_profiles,
)
from tests.helpers import assert_same_rows, create_df, collect_rows, read_table_rows
from tests.llm.corpus import create_texts_df


def count_ngrams(text: str | None) -> Counter:
    words = "".join(
        char if char.isalpha() else " " for char in (text or "").lower()
    ).split()
    ngrams = (
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3)
        for start in range(len(word) + 3 - n)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_predictions_match_reference_out_of_place_distance(spark, small_data):
    records = [row[:3] for row in read_table_rows(small_data, "documents")]
    records += [
        (-1, "Привет, мир", "ru"),
        (-2, "мир", None),
        (-3, "42!", "en"),
        (-4, None, "xx"),
        (-5, "𠀀", None),
    ]
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in records:
        if lang and text:
            counts_by_lang[lang] += count_ngrams(text)
    profiles = {
        lang: sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:200]
        for lang, counts in counts_by_lang.items()
    }

    expected = []
    for doc_id, text, _ in records:
        doc_counts = count_ngrams(text)
        top_ngrams = sorted(
            doc_counts, key=lambda ngram: (-doc_counts[ngram], len(ngram), ngram)
        )[:50]
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 200
                    for rank, ngram in enumerate(top_ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        expected.append(
            (doc_id, lang, 1 - distance / 200 / len(top_ngrams))
            if top_ngrams
            else (doc_id, "und", 0.0)
        )

    docs = create_df(
        spark, records, "doc_id bigint, text string, lang string"
    ).coalesce(1)
    assert_same_rows(
        identify_languages(docs, build_language_profiles(docs, 200), 50).drop(
            "text", "lang"
        ),
        expected,
    )


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = {
        doc_id: lang
        for doc_id, _, lang, *_ in read_table_rows(medium_data, "documents")
    }
    predictions = collect_rows(queries.predicted_languages(spark, medium_data))
    held_out_predictions = {
        doc_id: lang for doc_id, held_out, lang, _ in predictions if held_out
    }
    assert set(held_out_predictions) == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert sum(
        lang == labels[doc_id] for doc_id, lang in held_out_predictions.items()
    ) >= 0.97 * len(held_out_predictions)


def test_filter_keeps_only_known_languages(spark, medium_data):
    docs = queries.load(spark, medium_data)
    profiles = build_language_profiles(docs)
    assert filter_known_languages(docs, profiles).count() >= 0.99 * docs.count()

    edge_case_docs = create_texts_df(
        spark, [None, "", "12 + 34", "Совсем другой язык", "the other and that"]
    )
    assert collect_rows(filter_known_languages(edge_case_docs, profiles)) == [
        (4, "the other and that")
    ]
    empty_profiles = build_language_profiles(docs.withColumn("lang", lit(None)))
    assert sorted(
        doc_id
        for doc_id, _ in collect_rows(
            filter_known_languages(edge_case_docs, empty_profiles)
        )
    ) == [3, 4]
    assert set(
        collect_rows(
            identify_languages(edge_case_docs, empty_profiles).select(
                "lang_pred", "score"
            )
        )
    ) == {("und", 0.0)}
