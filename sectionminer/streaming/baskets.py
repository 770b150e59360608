"""Streaming jobs that build baskets and count their tokens and token pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from sectionminer.defaults import (
    MIN_BASKETS,
    MIN_LANGUAGES,
    MULTILINGUAL_SUPPORT,
    SITES,
)
from sectionminer.functions.thresholds import min_count
from sectionminer.functions.tokens import item_language
from sectionminer.operators.baskets import (
    count_items_and_baskets,
    collect_entity_tokens,
    parse_baskets,
    split_fields,
)
from sectionminer.operators.cooccurrence import count_cooccurrences
from sectionminer.operators.entities import unpivot_titles
from sectionminer.operators.sections import (
    explode_sections,
    merge_articles_within_batches,
)
from sectionminer.operators.stop_lists import (
    get_base_stop_list,
    drop_lang_stop_sections,
)
from sectionminer.runtime import (
    broadcast_if_small,
    checkpoint,
    prepare_lookup_table,
    with_unique_ids,
)
from sectionminer.sources.versioned import AppendTable, KeyedTable
from sectionminer.streaming.job import StreamJob


class TokenCounts(StreamJob):
    """Maintain running occurrence and basket counts for each token in the incoming basket lines."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        schema = "token string, occurrences bigint, n_baskets bigint"
        self.table = KeyedTable(spark, f"{output}/token_counts", schema, ["token"])

    def result(self) -> DataFrame:
        return self.table.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_items_and_baskets(split_fields(stream_df))
        return {"counts": self._each_batch(counts, self.table.upsert)}


class EntityBaskets(StreamJob):
    """Maintain one basket of distinct tokens per multilingual entity as articles arrive from each site.

    Baskets are held in keyed streaming state, so a micro-batch reads and writes only the baskets it changes. The
    underlying table also stores entities seen on only one site so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        links: DataFrame,
        stop_headings: DataFrame,
        sites: Sequence[str] = SITES,
    ):
        super().__init__(spark, output)
        titles = (
            unpivot_titles(links, sites).distinct().withColumnRenamed("lang", "origin")
        )
        self.titles = prepare_lookup_table(titles)
        self.stop_headings = get_base_stop_list(stop_headings)
        schema = "entity_id string, items array<string>, langs array<string>"
        self.table = KeyedTable(spark, f"{output}/baskets", schema, ["entity_id"])

    def result(self) -> DataFrame:
        baskets = self.table.read().select(
            "entity_id", "items", size("langs").alias("n_langs")
        )
        return baskets.filter(col("n_langs") >= MIN_LANGUAGES)

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        # Streaming has no adaptive query execution to handle skewed titles, so merge their articles before the join.
        linked_articles = merge_articles_within_batches(stream_df).join(
            self.titles, ["origin", "title"]
        )
        sections = drop_lang_stop_sections(
            explode_sections(linked_articles), self.stop_headings
        )
        return {
            "baskets": self._each_batch(
                collect_entity_tokens(sections, distinct=True, min_langs=1),
                self.table.upsert,
            )
        }


class CrossLanguagePairs(StreamJob):
    """Publish the cumulative frequent cross-language token pairs after each micro-batch of basket lines.

    Counting every pair would require state quadratic in the vocabulary size. Both tokens of a frequent pair must be
    frequent themselves, so only pairs of tokens on a watch list are counted. When an unwatched token becomes frequent,
    all tokens with at least half the minimum count are added to the list. Existing counts are kept, and only pairs with
    a newly added token are backfilled from the archived baskets that contain one, so every count stays exact.

    Each table is written at most once per batch id, based on the previous batch's state, so retries are idempotent.
    """

    # Baskets never contain an empty token, so it serves as a sentinel for the total basket count.
    _ANY_BASKET = ""
    _PAIR = ("token_a", "token_b")
    _BASKET = ("batch_id", "row_id")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_support: float = MULTILINGUAL_SUPPORT,
        min_baskets: int = MIN_BASKETS,
    ):
        super().__init__(spark, output)
        self.min_support = min_support
        self.min_baskets = min_baskets
        pair_schema = "token_a string, token_b string, freq bigint"
        basket_schema = (
            "batch_id bigint, row_id bigint, items array<string>, weight bigint"
        )
        self.archive = AppendTable(spark, f"{output}/baskets", basket_schema)
        self.token_counts = KeyedTable(
            spark, f"{output}/token_counts", "token string, freq bigint", ["token"]
        )
        self.watched = KeyedTable(
            spark, f"{output}/watched_tokens", "token string", ["token"]
        )
        self.pair_counts = KeyedTable(
            spark, f"{output}/pair_counts", pair_schema, self._PAIR
        )
        self.frequent = KeyedTable(
            spark, f"{output}/frequent_pairs", pair_schema, self._PAIR
        )

    def result(self) -> DataFrame:
        return self.frequent.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pairs": parse_baskets(stream_df).writeStream.foreachBatch(self._add_batch)
        }

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        weighted_baskets = batch_df.groupBy(sort_array("items").alias("items")).agg(
            count("*").alias("weight")
        )
        baskets = with_unique_ids(weighted_baskets, "row_id").withColumn(
            "batch_id", lit(batch_id)
        )
        self.archive.append(baskets, batch_id)

        tokens = baskets.select(
            explode(array_append("items", self._ANY_BASKET)).alias("token"), "weight"
        )
        self.token_counts.add(
            tokens.groupBy("token").agg(F.sum("weight").alias("freq")), batch_id
        )
        token_counts = self.token_counts.read(batch_id)
        is_total = col("token") == self._ANY_BASKET
        n_baskets = coalesce(F.sum("freq"), lit(0))
        min_freq = (
            token_counts.filter(is_total)
            .agg(min_count(n_baskets, self.min_support, self.min_baskets))
            .first()[0]
        )

        watched_tokens = self.watched.read(batch_id - 1)
        candidate_tokens = token_counts.filter(
            ~is_total & (2 * col("freq") >= min_freq)
        )
        new_tokens = checkpoint(
            candidate_tokens.join(watched_tokens, "token", "left_anti")
        )
        counts = self._count_pairs(
            baskets, watched_tokens.withColumn("is_due", lit(True))
        )
        if not new_tokens.filter(col("freq") >= min_freq).isEmpty():
            self.watched.upsert(new_tokens, batch_id)
            counts = counts.union(
                self._fill_in(
                    new_tokens.select("token"),
                    watched_tokens,
                    self.archive.read(batch_id),
                )
            )
        self.pair_counts.add(counts, batch_id)
        self._publish(min_freq, batch_id)

    def _publish(self, min_freq: int, batch_id: int) -> None:
        """Publish frequent pairs. Counts and threshold never fall, so only already frequent or updated pairs qualify."""
        candidates = self.frequent.read(batch_id - 1).union(
            self.pair_counts.upserted(batch_id - 1, batch_id)
        )
        frequent_pairs = (
            candidates.filter(col("freq") >= min_freq)
            .groupBy(*self._PAIR)
            .agg(F.max("freq").alias("freq"))
        )
        self.frequent.replace(frequent_pairs, batch_id)

    def _fill_in(
        self, new_tokens: DataFrame, watched_tokens: DataFrame, archive: DataFrame
    ) -> DataFrame:
        """Compute backfill counts over the full stream history for pairs that contain a newly watched token."""
        occurrences = archive.select(*self._BASKET, explode("items").alias("token"))
        basket_keys = prepare_lookup_table(
            occurrences.join(broadcast_if_small(new_tokens), "token")
            .select(*self._BASKET)
            .distinct()
        )
        tokens = new_tokens.withColumn("is_due", lit(True)).union(
            watched_tokens.withColumn("is_due", lit(False))
        )
        return self._count_pairs(
            archive.join(basket_keys, list(self._BASKET), "left_semi"), tokens
        )

    def _count_pairs(self, baskets: DataFrame, tokens: DataFrame) -> DataFrame:
        """Count cross-language pairs of ``tokens`` in which at least one token has ``is_due`` set."""
        filtered_baskets = (
            baskets.select(*self._BASKET, "weight", explode("items").alias("token"))
            .join(prepare_lookup_table(tokens), "token")
            .groupBy(*self._BASKET, "weight")
            .agg(sort_array(collect_list(struct("token", "is_due"))).alias("items"))
            .withColumn("due", F.filter("items", lambda item: item["is_due"]))
        )
        left = col("id_a.token")
        right = col("id_b.token")
        is_unique_cross_lang_pair = (item_language(left) != item_language(right)) & (
            (left < right) | ~col("id_b.is_due")
        )
        counts = count_cooccurrences(
            filtered_baskets, "due", "items", is_unique_cross_lang_pair, col("weight")
        )
        return counts.select(least(left, right), greatest(left, right), "freq").toDF(
            *self._PAIR, "freq"
        )
