import random

import pytest
from sectionminer.operators.closures import closed_itemsets
from tests import brute_force
from tests.helpers import assert_same_rows, create_baskets_df

ITEMS = ["a", "b", "c", "d", "e", "", "tab\there", "Ａ", "\U0001f3b2"]


def make_random_lists(seed: int, count: int) -> list[list[str]]:
    """Generate random item lists, a third of which are duplicates of one fixed list."""
    rng = random.Random(seed)
    return [rng.sample(ITEMS, rng.randint(0, 6)) for _ in range(count * 2 // 3)] + [
        ITEMS[:5]
    ] * (count // 3)


@pytest.mark.parametrize(("task_items", "in_all"), [(80, []), (1, ["x"])])
def test_closed_itemsets_match_brute_force(spark, task_items, in_all):
    baskets = [[*items, *in_all] for items in make_random_lists(6, 90)]
    counts = {
        frozenset(items): freq
        for items, freq in brute_force.count_itemsets(baskets, 3).items()
    }
    superset_freqs = {
        items: [freq for other, freq in counts.items() if items < other]
        for items in counts
    }
    expected = [
        (sorted(items), freq, not superset_freqs[items])
        for items, freq in counts.items()
        if freq not in superset_freqs[items]
    ]
    result_df = closed_itemsets(
        create_baskets_df(spark, [[*items, None] for items in baskets]),
        0.0,
        3,
        task_items,
    )
    assert_same_rows(result_df, expected)
