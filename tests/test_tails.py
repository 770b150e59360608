import tracemalloc
from itertools import combinations
from math import comb

import pyarrow as pa
import pytest

from sectionminer.operators.closures import closed_itemsets
from tests.helpers import assert_same_rows, create_baskets_df


@pytest.mark.parametrize("mine", [closed_itemsets])
def test_peak_memory_is_bounded_for_prefix_at_task_size_limit(spark, monkeypatch, mine):
    items = list("abcdefghijklmnop")
    task_items = 8 * comb(15, 7)
    peak_bytes = []
    baskets_df = create_baskets_df(spark, list(map(list, combinations(items, 8))))
    original_map_in_arrow = type(baskets_df).mapInArrow

    def profile_map_in_arrow(df, func, schema):
        batches = df.orderBy("run").toArrow().to_batches(500)
        tracemalloc.start()
        try:
            list(func(iter(batches)))
            peak_bytes.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        return original_map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(baskets_df), "mapInArrow", profile_map_in_arrow)
    result_df = mine(baskets_df, 0.0, comb(14, 6), task_items=task_items)
    expected = [
        (subset, comb(16 - size, 8 - size))
        for size in (1, 2)
        for subset in combinations(items, size)
    ]
    assert_same_rows(result_df.select("items", "freq"), expected)
    assert max(peak_bytes) < 80 * task_items
