"""Streaming jobs that process incoming dump files and revisions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    transform,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from sectionminer import schemas
from sectionminer.defaults import SITES
from sectionminer.functions.headings import strip_markup
from sectionminer.functions.records import utc_date
from sectionminer.functions.tokens import distinct_items
from sectionminer.operators.articles import extract_sections, to_articles
from sectionminer.operators.recommendations import RuleRecommender
from sectionminer.operators.revisions import PAGE_KEY, get_current_sections
from sectionminer.sources.dumps import parse_valid_pages
from sectionminer.sources.text import read_rules
from sectionminer.sources.versioned import AppendTable, KeyedTable
from sectionminer.streaming.job import StreamJob, deduplicate_stream

MAX_DELAY = timedelta(hours=24)


class SectionImport(StreamJob):
    """Append the headings of each incoming dump page to a Parquet table, deduplicating redelivered pages."""

    def __init__(self, spark: SparkSession, output: str, sites: Sequence[str] = SITES):
        super().__init__(spark, output)
        self.sites = sites
        self.table = AppendTable(spark, f"{output}/sections", schemas.MERGED_SECTIONS)

    def result(self) -> DataFrame:
        return self.table.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        articles = to_articles(
            parse_valid_pages(stream_df.filter(col("origin").isin(*self.sites)))
        )
        sections = extract_sections(
            articles.select(*PAGE_KEY, "revision_id", "title", "text")
        )
        return {
            "sections": self._each_batch(
                deduplicate_stream(sections), self.table.append
            )
        }


class CurrentSections(StreamJob):
    """Maintain one row per page with the headings of its latest revision. Late-arriving older revisions are ignored."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = KeyedTable(
            spark, f"{output}/current_sections", schemas.CURRENT_SECTIONS, PAGE_KEY
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "pages": self._each_batch(
                get_current_sections(stream_df), self.table.upsert
            )
        }


class DailyHeadingCounts(StreamJob):
    """Count distinct revisions and pages per UTC day, site and heading.

    Revisions received more than ``max_delay`` after their edit are routed to the ``late`` table instead. Lateness is
    computed from the row's own timestamps rather than a watermark, so the counts do not depend on arrival order.
    """

    _KEY = ("edit_day", "origin", "heading")
    _SCHEMA = "edit_day date, origin string, heading string, n_revisions bigint, n_pages bigint"

    def __init__(
        self, spark: SparkSession, output: str, max_delay: timedelta = MAX_DELAY
    ):
        super().__init__(spark, output)
        self.max_delay = max_delay
        self.table = KeyedTable(
            spark, f"{output}/daily_counts", self._SCHEMA, self._KEY
        )
        self.late = KeyedTable(
            spark,
            f"{output}/late_revisions",
            schemas.REVISIONS,
            ["origin", "revision_id"],
        )

    def result(self) -> DataFrame:
        return self.table.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        delay_micros = unix_micros("received_at") - unix_micros("edited_at")
        is_late = delay_micros > self.max_delay // timedelta(microseconds=1)

        # Streaming does not support distinct aggregations. Instead, emit one occurrence per revision (with all its
        # headings) and one per page and heading, then deduplicate the occurrences and count their headings.
        page_structs = transform(
            "headings",
            lambda heading: _build_occurrence_struct(True, "page_id", array(heading)),
        )
        all_structs = array_append(
            page_structs,
            _build_occurrence_struct(False, "revision_id", col("headings")),
        )
        occurrences = (
            extract_sections(stream_df.filter(~is_late))
            .withColumn("headings", distinct_items("sections"))
            .select(
                utc_date("edited_at").alias("edit_day"), "origin", inline(all_structs)
            )
        )
        return {
            "counts": self._each_batch(deduplicate_stream(occurrences), self._count),
            "late": self._each_batch(stream_df.filter(is_late), self._set_aside),
        }

    def _set_aside(self, late_revisions: DataFrame, batch_id: int) -> None:
        self.late.upsert(late_revisions.distinct(), batch_id)

    def _count(self, occurrences: DataFrame, batch_id: int) -> None:
        counts = (
            occurrences.withColumn("heading", explode("headings"))
            .groupBy(*self._KEY)
            .agg(
                count_if(~col("is_page")).alias("n_revisions"),
                count_if("is_page").alias("n_pages"),
            )
        )
        min_edit_day = occurrences.agg(F.min("edit_day")).first()[0]
        self.table.add(counts, batch_id, within=col("edit_day") >= lit(min_edit_day))


def _build_occurrence_struct(is_page: bool, id_col: str, headings: Column) -> Column:
    return struct(
        lit(is_page).alias("is_page"),
        col(id_col).alias("carrier_id"),
        headings.alias("headings"),
    )


class RevisionRecommendations(StreamJob):
    """Append heading recommendations for each incoming revision of one site, using the rules at ``rules_path``."""

    _SCHEMA = "revision_id bigint, rank int, page_id bigint, heading string, confidence double"

    def __init__(
        self, spark: SparkSession, output: str, rules_path: str, site: str = SITES[0]
    ):
        super().__init__(spark, output)
        self.site = site
        self.recommender = RuleRecommender(read_rules(spark, rules_path))
        self.table = AppendTable(spark, f"{output}/recommendations", self._SCHEMA)

    def result(self) -> DataFrame:
        return self.table.read()

    def _sinks(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        revisions = extract_sections(stream_df.filter(col("origin") == self.site))
        # Strip markup to match the headings that the rules were mined from.
        items = distinct_items(transform("sections", strip_markup))
        baskets = revisions.select("revision_id", "page_id", items.alias("items"))
        return {
            "recommendations": self._each_batch(
                deduplicate_stream(baskets), self._recommend
            )
        }

    def _recommend(self, baskets: DataFrame, batch_id: int) -> None:
        self.table.append(self.recommender.recommend(baskets), batch_id)
