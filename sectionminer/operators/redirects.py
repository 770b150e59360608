"""Resolve the titles linked from entities to their final articles by following redirect chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit, when

from sectionminer.defaults import ARTICLE_NAMESPACE
from sectionminer.runtime import checkpoint

_UNRESOLVED_STATUS = "open"


def resolve_links(titles: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``status``, ``final_title`` and ``hops`` to each distinct ``entity_id``, ``lang`` and ``title``.

    The status is ``direct`` for an article's title, ``redirected`` if redirects lead to an article, ``broken`` if the
    title or its target is missing and ``loop`` for a redirect cycle. The last two have null ``final_title`` and ``hops``.
    """
    status = coalesce("status", lit("broken"))
    reaches_article = status.isin("direct", "redirected")
    resolved = titles.distinct().join(
        _resolve_redirect_chains(_build_redirect_edges(pages)),
        ["lang", "title"],
        "left",
    )
    return resolved.select(
        "entity_id",
        "lang",
        "title",
        status.alias("status"),
        when(reaches_article, col("target")).alias("final_title"),
        when(reaches_article, col("hops")).alias("hops"),
    )


def _build_redirect_edges(pages: DataFrame) -> DataFrame:
    """Map each title to its immediate target. For duplicate titles, prefer an article, then the smallest target."""
    titles = (
        pages.filter((col("ns") == ARTICLE_NAMESPACE) & col("title").isNotNull())
        .groupBy(col("origin").alias("lang"), "title")
        .agg(
            bool_or(~col("is_redirect")).alias("is_article"),
            F.min("redirect_title").alias("target"),
        )
    )
    is_article = col("is_article")
    target = col("target")
    return titles.filter(is_article | target.isNotNull()).select(
        "lang",
        "title",
        when(is_article, col("title")).otherwise(target).alias("target"),
        when(is_article, 0).otherwise(1).alias("hops"),
        when(is_article, "direct").otherwise(_UNRESOLVED_STATUS).alias("status"),
    )


def _resolve_redirect_chains(edges: DataFrame) -> DataFrame:
    """Resolve redirect chains by pointer jumping, which doubles the distance covered in each iteration.

    A terminating chain has a title at every distance from its end, so each iteration resolves part of it. When an
    iteration resolves nothing, every remaining title is on a cycle or leads into one.
    """
    edges = checkpoint(edges)
    is_pending = col("status") == _UNRESOLVED_STATUS
    resolved = edges.filter(~is_pending)
    pending = edges.filter(is_pending)
    current_edges = edges
    while True:
        next_edges = current_edges.toDF(
            "lang", "target", "next_target", "next_hops", "next_status"
        )
        next_status = coalesce("next_status", lit("broken"))
        updated = checkpoint(
            pending.join(next_edges, ["lang", "target"], "left").select(
                "lang",
                "title",
                col("next_target").alias("target"),
                (col("hops") + col("next_hops")).alias("hops"),
                when(next_status == "direct", "redirected")
                .otherwise(next_status)
                .alias("status"),
            )
        )
        resolved = resolved.union(updated.filter(~is_pending))
        pending = updated.filter(is_pending)
        n_pending, n_resolved = updated.agg(
            count_if(is_pending), count_if(~is_pending)
        ).first()
        if not (n_pending and n_resolved):
            return resolved.union(pending.withColumn("status", lit("loop")))
        current_edges = resolved.union(pending)
