import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sectionminer.llm import queries
from sectionminer.llm.language_model import PitmanYorConfig, score_documents
from sectionminer.llm.seating import sample_tables
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import read_sample_texts, create_texts_df, tokenize_words

FAST_PITMAN_YOR = PitmanYorConfig(burn_in=0, samples=2)


class Restaurant:
    """Reference Chinese restaurant process sampler that adds or removes one customer at a time."""

    def __init__(
        self,
        discount: float,
        strength: float,
        parent: "Restaurant | float",
        rng: random.Random,
    ):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)
        self.n_customers = 0
        self.n_tables = 0

    def weights(self, word: str) -> list[float]:
        base_prob = (
            self.parent
            if isinstance(self.parent, float)
            else self.parent.probability(word)
        )
        new_table_weight = (self.strength + self.discount * self.n_tables) * base_prob
        return [*(size - self.discount for size in self.tables[word]), new_table_weight]

    def probability(self, word: str) -> float:
        return sum(self.weights(word)) / (self.strength + self.n_customers)

    def move(self, word: str, delta: int) -> None:
        weights = self.weights(word) if delta > 0 else self.tables[word]
        sizes = [*self.tables[word], 0]
        sizes[self.rng.choices(range(len(weights)), weights)[0]] += delta
        prev_n_tables, self.tables[word] = len(self.tables[word]), [
            size for size in sizes if size
        ]
        self.n_customers += delta
        if len(self.tables[word]) != prev_n_tables:
            self.n_tables += delta
            if isinstance(self.parent, Restaurant):
                self.parent.move(word, delta)


def extract_bigrams(text: str) -> list[tuple[str, str]]:
    return list(
        zip(["", *tokenize_words(text)], [*tokenize_words(text), ""], strict=True)
    )


def make_markov_texts(n_texts: int) -> list[str]:
    """Generate synthetic texts in which each word often depends on the previous one."""
    rng, texts = random.Random(0), []
    for _ in range(n_texts):
        word_ids = [0]
        for _ in range(rng.randint(10, 40)):
            word_ids.append(
                word_ids[-1] * 7 % 31 + 1
                if rng.random() < 0.5
                else int(rng.paretovariate(0.6))
            )
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


@pytest.mark.parametrize(
    ("customers", "appeal"),
    [(2, 0.3), (40, 2), (256, 50), (900, 0.5), (900, 20), (900, 700)],
)
def test_sampled_table_counts_match_stirling_distribution(customers, appeal):
    log_weights = np.zeros(1)
    for n_seated in range(1, customers):
        existing_table_log_weights = np.append(
            log_weights + np.log(n_seated - 0.8 * np.arange(1, n_seated + 1)), -np.inf
        )
        log_weights = np.logaddexp(
            existing_table_log_weights,
            np.append(-np.inf, log_weights + math.log(appeal)),
        )
    rng = np.random.default_rng(0)
    weights = np.exp(log_weights - log_weights.max())
    expected = 1 + rng.choice(customers, 20_000, p=weights / weights.sum())
    actual = sample_tables(
        np.full(20_000, customers), np.full(20_000, math.log(appeal)), 0.8, rng
    )
    assert actual.mean() == pytest.approx(
        expected.mean(), rel=0.01, abs=0.1 if customers > 256 else 0.02
    )
    assert actual.std() == pytest.approx(expected.std(), rel=0.05, abs=0.1)


def test_scores_match_sequential_gibbs_sampler(spark):
    texts = make_markov_texts(150)
    config = PitmanYorConfig()
    rng = random.Random(0)
    train_bigrams = [bigram for text in texts[:120] for bigram in extract_bigrams(text)]
    root = Restaurant(
        config.root_discount,
        config.root_strength,
        1 / (len({word for _, word in train_bigrams}) + 1),
        rng,
    )
    contexts = defaultdict(
        lambda: Restaurant(config.discount, config.strength, root, rng)
    )
    mean_probs = dict.fromkeys(
        (bigram for text in texts for bigram in extract_bigrams(text)), 0.0
    )
    for sweep in range(60):
        for context, word in train_bigrams:
            for delta in (-1, 1) if sweep else (1,):
                contexts[context].move(word, delta)
        for context, word in mean_probs if sweep >= 20 else ():
            mean_probs[context, word] += contexts[context].probability(word) / 40

    scores = score_documents(
        create_texts_df(spark, texts), col("doc_id") >= 120, config, group_bytes=500
    )
    actual = [
        score for (score,) in collect_rows(scores.orderBy("doc_id").select("score"))
    ]
    expected = [
        sum(math.log10(mean_probs[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]
    assert actual == pytest.approx(expected, rel=0.04)
    assert sum(actual[120:]) == pytest.approx(sum(expected[120:]), rel=0.005)


def test_scores_are_independent_of_partitioning_and_favor_training_word_order(spark):
    texts = make_markov_texts(100)
    texts += [" ".join(reversed(text.split())) for text in texts[80:]]
    docs = create_texts_df(spark, texts)
    held_out = col("doc_id") >= 80
    scores = (
        score_documents(docs.coalesce(1), held_out, FAST_PITMAN_YOR)
        .orderBy("doc_id")
        .collect()
    )
    assert_same_rows(
        score_documents(docs.repartition(5), held_out, FAST_PITMAN_YOR), scores
    )
    assert all(row.score > row.base_score for row in scores[80:100])
    assert all(
        row.perplexity < reversed_row.perplexity
        for row, reversed_row in zip(scores[80:100], scores[100:], strict=True)
    )


def test_counts_and_base_scores_match_reference_and_model_beats_unigram_baseline(
    spark, medium_data
):
    tokens_by_doc = {
        doc_id: [*tokenize_words(text), ""]
        for doc_id, text in read_sample_texts(medium_data).items()
    }
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens_by_doc
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not held_out[doc_id]
        for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    base_scores = {
        doc_id: sum(math.log10((counts[t] + 1) / smoothed_total) for t in tokens)
        for doc_id, tokens in tokens_by_doc.items()
    }
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(t in counts for t in tokens),
            total,
            base_scores[doc_id],
        )
        for doc_id, tokens in tokens_by_doc.items()
    ]

    scores = queries.language_model_scores(spark, medium_data).collect()
    assert_same_rows([row[:6] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_empty_training_set_gives_every_token_probability_one(spark):
    scores = score_documents(
        create_texts_df(spark, [None, " a\x0bB\u00a0c "]),
        lit(None).cast("boolean"),
        FAST_PITMAN_YOR,
    )
    assert sorted(collect_rows(scores)) == [
        (0, True, 1, 0, 0, 0.0, 0.0, 1.0),
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0),
    ]
