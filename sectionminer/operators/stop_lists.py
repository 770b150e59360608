"""Stop lists of boilerplate headings that carry no information about an article's subject."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from sectionminer import schemas
from sectionminer.defaults import (
    ALIGNMENT_ONLY_STOP_HEADINGS,
    BASE_STOP_HEADINGS,
    SINGLE_LANGUAGE_STOP_HEADINGS,
)


def get_default_stop_headings(spark: SparkSession) -> DataFrame:
    """Return the built-in per-site stop lists as a table of ``origin``, ``heading`` and ``alignment_only``."""
    entries = [
        struct(lit(site), lit(heading), lit(alignment_only))
        for alignment_only, headings_by_site in (
            (False, BASE_STOP_HEADINGS),
            (True, ALIGNMENT_ONLY_STOP_HEADINGS),
        )
        for site, headings in headings_by_site.items()
        for heading in headings
    ]
    # Build the table from literals so that Spark knows its size and can choose a broadcast join.
    rows = array(*entries).cast(f"array<struct<{schemas.STOP_HEADINGS}>>")
    return spark.range(0, 1, numPartitions=1).select(inline(rows))


def get_base_stop_list(stop_headings: DataFrame) -> DataFrame:
    """Return the stop headings that apply to baskets. Alignment uses the full table."""
    return stop_headings.filter(~col("alignment_only"))


def drop_stop_sections(
    baskets: DataFrame, stop_list: Sequence[str] = SINGLE_LANGUAGE_STOP_HEADINGS
) -> DataFrame:
    """Remove the stop headings from each basket's ``items``. Baskets that become empty are kept."""
    return baskets.withColumn(
        "items", F.filter("items", lambda heading: ~heading.isin(*stop_list))
    )


def drop_lang_stop_sections(
    section_rows: DataFrame, stop_headings: DataFrame
) -> DataFrame:
    """Drop the rows whose ``heading`` is a stop heading for their ``lang``. Remaining rows are not deduplicated."""
    stop_keys = stop_headings.select(col("origin").alias("lang"), "heading")
    return section_rows.join(stop_keys, ["lang", "heading"], "left_anti").select(
        *section_rows.columns
    )
