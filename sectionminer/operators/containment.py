"""Find the itemsets contained in each basket, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
)

from sectionminer.functions.records import prevent_pushdown
from sectionminer.functions.tokens import distinct_items
from sectionminer.runtime import SaltedLookup, with_unique_ids

_EMPTY_SET_ID = -1


class SetIndex:
    """A prefix tree over sorted, non-empty ``items`` arrays, built once and reused across searches.

    A search traverses the tree, extending each basket's subsets by one item per level. A basket is therefore never
    compared with a set it shares no prefix with, and subsets outside the tree are never enumerated.

    ``sets`` assigns a ``set_id`` to the ``items`` of every indexed set and each of its prefixes.
    """

    def __init__(self, itemsets: DataFrame):
        prefix_lengths = itemsets.select(
            "items", explode(sequence(lit(1), size("items"))).alias("length")
        )
        self.sets = with_unique_ids(
            prefix_lengths.select(
                F.slice("items", 1, col("length")).alias("items")
            ).distinct(),
            "set_id",
        )
        self._depth = self.sets.agg(F.max(size("items"))).first()[0] or 1

        children = self.sets.select(
            F.slice("items", 1, size("items") - 1).alias("items"),
            try_element_at("items", lit(-1)).alias("item"),
            col("set_id").alias("child_id"),
            size("items").alias("level"),
        )
        edges = (
            children.join(self.sets, "items", "left")
            .fillna(_EMPTY_SET_ID, ["set_id"])
            .drop("items")
        )
        self._edges = SaltedLookup(edges, ["set_id", "item"])

    def contained_in(self, baskets: DataFrame) -> DataFrame:
        """Return one row per basket and ``set_id`` contained in it, with the basket's ``items`` sorted."""
        other_columns = [name for name in baskets.columns if name != "items"]
        frontier = baskets.select(
            *other_columns,
            prevent_pushdown(sort_array(distinct_items("items"))).alias("items")
        )
        frontier = frontier.withColumns(
            {"set_id": lit(_EMPTY_SET_ID).cast("bigint"), "next": lit(0)}
        )

        # The position just past the last item is a sentinel for "stop extending". It keeps completed subsets in the
        # frontier, so the search is a single chain of joins instead of a union of one chain per length. Those rows
        # are spread across all tasks, and the unwanted empty subset never reaches the first join.
        position, end = col("taken"), size("items")
        positions = explode(sequence("next", end)).alias("taken")
        item = get("items", position).alias("item")
        next_set_id = (
            when(position == end, col("set_id"))
            .otherwise(col("child_id"))
            .alias("set_id")
        )
        next_position = least(position + 1, end).alias("next")
        for level in range(1, self._depth + 1):
            candidates = frontier.select("*", positions).select("*", item)
            candidates = self._edges.join(
                candidates,
                "inner" if level == 1 else "left",
                needed=col("level") == level,
            )
            frontier = candidates.select(
                *other_columns, "items", next_set_id, next_position
            ).filter(col("set_id") != _EMPTY_SET_ID)
        return frontier.drop("next")
