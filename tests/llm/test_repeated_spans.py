import random
import re
from itertools import accumulate

import pyarrow as pa

from sectionminer.llm import queries
from sectionminer.llm.arrays import hash_strings
from sectionminer.llm.repeated_spans import remove_repeated_spans
from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import (
    make_random_text,
    read_sample_texts,
    create_texts_df,
    tokenize_words,
)


def tokenize_sentences(text: str) -> list[list[str]]:
    sentences = []
    for line in text.split("\n"):
        sentences.append([])
        for word in tokenize_words(line):
            sentences[-1].append(word)
            if re.search(r"""[.!?]["')\]]?$""", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def reference_spans(sentences: list[list[str]]) -> list[tuple[int, bool, int]]:
    """Return (start, is_partial, end) for each span, using word offsets with an exclusive end."""
    offsets = [0, *accumulate(map(len, sentences))]
    spans, anchors = [], set()
    for i, start in enumerate(offsets):
        for n_sentences, end in enumerate(offsets[i + 1 : i + 21], 1):
            if end - start >= 20 or (end - start >= 12 and n_sentences >= 3):
                spans.append((start, False, end))
                anchors.update([start] if end - start > 30 else [])
                break
    for start, sentence in zip(offsets, sentences, strict=False):
        hashes = hash_strings(pa.array(sentence)).tolist() if len(sentence) > 20 else []
        anchors.update(
            start + min(range(pos, pos + 20), key=hashes.__getitem__)
            for pos in range(1, len(sentence) - 19)
        )
    return sorted(
        spans
        + [(start, True, start + 30) for start in anchors if start + 30 <= offsets[-1]]
    )


def reference_remove_spans(texts: dict[int, str]) -> list[tuple]:
    seen_in_earlier_docs, results = set(), []
    for doc_id, text in sorted(texts.items()):
        sentences, seen_in_doc, removed_positions, partial_matches = (
            tokenize_sentences(text),
            set(),
            set(),
            [],
        )
        words = tuple(word for sentence in sentences for word in sentence)
        for start, is_partial, end in reference_spans(sentences):
            if is_partial and words[start:end] in seen_in_earlier_docs:
                partial_matches.append(range(start, end))
            elif not is_partial and (
                words[start:end] in seen_in_earlier_docs
                or words[start:end] in seen_in_doc
            ):
                removed_positions.update(range(start, end))
            seen_in_doc.add(words[start:end])
        seen_in_earlier_docs |= seen_in_doc
        removed_positions.update(*filter(removed_positions.isdisjoint, partial_matches))
        sentence_indices = [i for i, sentence in enumerate(sentences) for _ in sentence]
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append(
            (
                doc_id,
                remaining_words,
                len({sentence_indices[pos] for pos in removed_positions}),
                len(removed_positions),
            )
        )
    return results


def test_span_removal_matches_brute_force_on_sample_documents(spark, medium_data):
    texts = read_sample_texts(medium_data)
    result = collect_rows(queries.deduplicated_texts(spark, medium_data))
    assert_same_rows(
        [(doc_id, tokenize_words(text), *counts) for doc_id, text, *counts in result],
        reference_remove_spans(texts),
    )
    assert all(
        text == texts[doc_id] for doc_id, text, n_removed, _ in result if not n_removed
    )


def test_removes_only_later_occurrences_and_preserves_formatting(spark):
    rng = random.Random(0)
    passage = make_random_text(rng, 4)
    intra_doc_passage = make_random_text(rng, 3)
    long_sentence = make_random_text(rng, 1, 25)
    cases = [
        (f"Start. {passage} {long_sentence}", None, 0),
        (f"  Één!\n\n{passage.upper()} 😀 End.\n", "  Één!\n\n😀 End.\n", 4),
        (passage.replace(" ", "\t "), "", 4),
        (
            f"{intra_doc_passage}\nMiddle?\n{intra_doc_passage}",
            f"{intra_doc_passage}\nMiddle?",
            3,
        ),
        (f"{long_sentence} Rest", "Rest", 1),
        ("Yes. No. Maybe.", None, 0),
        ("Yes. No. Maybe.", None, 0),
        (None, None, 0),
    ]
    result = remove_repeated_spans(
        create_texts_df(spark, [text for text, *_ in cases])
    ).drop("n_removed_words")
    assert sorted(collect_rows(result)) == [
        (doc_id, cleaned if n_removed else text, n_removed)
        for doc_id, (text, cleaned, n_removed) in enumerate(cases)
    ]


def test_duplicate_ids_tie_and_null_ids_sort_last(spark):
    text = make_random_text(random.Random(1), 3)
    docs = create_df(
        spark,
        [(doc_id, text, 1) for doc_id in (None, 9, 9, 4, 4)],
        "doc_id bigint, text string, n_chars int",
    )
    expected = [(4, text, 1, 0, 0)] * 2 + [
        (doc_id, "", 0, 3, 18) for doc_id in (None, 9, 9)
    ]
    assert_same_rows(remove_repeated_spans(docs), expected)


def test_repeated_fifty_word_passage_is_detected_at_any_offset(spark):
    rng = random.Random(2)

    def make_words(n_words: int, period_prob: float) -> list[str]:
        return [
            f"w{rng.getrandbits(40)}" + "." * (rng.random() < period_prob)
            for _ in range(n_words)
        ]

    cases = []
    for period_prob in (0, 0.02, 0.05, 0.1, 0.3) * 60:
        passage = make_words(50, period_prob)
        for _ in range(2):
            cases.append(
                (
                    make_words(rng.randrange(40), period_prob),
                    passage,
                    make_words(rng.randrange(40), period_prob),
                )
            )
    result = remove_repeated_spans(
        create_texts_df(spark, [" ".join(sum(case, [])) for case in cases])
    )
    for (doc_id, text, _, n_removed), (prefix, passage, suffix) in zip(
        sorted(collect_rows(result)), cases, strict=True
    ):
        assert [word for word in text.split() if word not in passage] == prefix + suffix
        assert n_removed >= 12 if doc_id % 2 else n_removed == 0
