"""Process page histories. Revisions are ordered by ``edited_at``, then ``revision_id``, regardless of arrival order.

Headings are extracted before any shuffle, so page text is never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_distinct,
    get,
    lag,
    lead,
    max_by,
    size,
    spark_partition_id,
    struct,
)

from sectionminer.functions.headings import extract_raw_headings
from sectionminer.functions.tokens import distinct_items
from sectionminer.operators.articles import extract_sections
from sectionminer.runtime import checkpoint

PAGE_KEY = ["origin", "page_id"]
_REVISION_ORDER_COLUMNS = ["edited_at", "revision_id"]


def revision_sort_key() -> Column:
    """Return a sort key that orders a page's revisions from oldest to newest."""
    return struct(*_REVISION_ORDER_COLUMNS)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each page. Uses map-side partial aggregation and also works on streams."""
    value_cols = [name for name in revisions.columns if name not in PAGE_KEY]
    latest = revisions.groupBy(*PAGE_KEY).agg(
        max_by(struct(*value_cols), revision_sort_key()).alias("latest")
    )
    return latest.select(*PAGE_KEY, "latest.*")


def get_current_sections(revisions: DataFrame) -> DataFrame:
    """Return the ``sections`` of each page's latest revision with visible text; empty if it has no headings."""
    projected = revisions.select(*PAGE_KEY, "revision_id", "edited_at", "title", "text")
    return get_latest_revisions(extract_sections(projected, keep_empty=True))


def get_latest_raw_sections(revisions: DataFrame) -> DataFrame:
    """Like ``get_current_sections``, but the headings keep their case and are joined by tabs."""
    sections = extract_raw_headings("text").alias("sections")
    visible = revisions.filter(col("text").isNotNull())
    return get_latest_revisions(
        visible.select(*PAGE_KEY, "revision_id", "edited_at", "title", sections)
    )


def count_heading_renames(
    revisions: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Count the edits that removed exactly one heading from a page and added exactly one.

    ``n_partitions`` is the number of range partitions for the history; by default Spark chooses it.
    """
    history = (
        extract_sections(
            revisions.select(*PAGE_KEY, "revision_id", "edited_at", "text"),
            keep_empty=True,
        )
        .withColumn("sections", distinct_items("sections"))
        .distinct()
    )
    edits = _pair_consecutive_revisions(history, n_partitions).select(
        *PAGE_KEY,
        array_except("before", "after").alias("left"),
        array_except("after", "before").alias("entered")
    )
    return (
        edits.filter((size("left") == 1) & (size("entered") == 1))
        .groupBy(
            "origin",
            get("left", 0).alias("old_heading"),
            get("entered", 0).alias("new_heading"),
        )
        .agg(count("*").alias("n_renames"), count_distinct("page_id").alias("n_pages"))
    )


def _pair_consecutive_revisions(
    history: DataFrame, n_partitions: int | None
) -> DataFrame:
    """Return the sections ``before`` and ``after`` each revision; ``before`` is null for a page's first revision.

    A window per page would send a heavily edited page to a single task. To avoid that skew, the history is
    range-partitioned into slices of similar size. One window pairs the revisions within a slice, and a second, over
    only a page's first and last revision in each slice, pairs them across slice boundaries.
    """
    range_args = (
        [*PAGE_KEY, *_REVISION_ORDER_COLUMNS]
        if n_partitions is None
        else [n_partitions, *PAGE_KEY, *_REVISION_ORDER_COLUMNS]
    )
    partitioned = checkpoint(
        history.repartitionByRange(*range_args).withColumn(
            "slice", spark_partition_id()
        )
    )

    slice_window = Window.partitionBy(*PAGE_KEY, "slice").orderBy(
        *_REVISION_ORDER_COLUMNS
    )
    paired = partitioned.withColumnRenamed("sections", "after").withColumns(
        {
            "before": lag("after").over(slice_window),
            "is_last": lead("revision_id").over(slice_window).isNull(),
        }
    )
    is_first = col("before").isNull()
    page_window = Window.partitionBy(*PAGE_KEY).orderBy(*_REVISION_ORDER_COLUMNS)
    boundary_rows = paired.filter(is_first | col("is_last")).withColumn(
        "previous", lag("after").over(page_window)
    )
    boundary_pairs = boundary_rows.filter(is_first).select(
        *PAGE_KEY, col("previous").alias("before"), "after"
    )
    return (
        paired.filter(~is_first)
        .select(*PAGE_KEY, "before", "after")
        .union(boundary_pairs)
    )
