"""Incrementally update the stored headings, links and match counts without reimporting full dumps.

Every update writes only the changes, is idempotent, and leaves the previous table version intact if it fails.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    size,
    struct,
    when,
)

from sectionminer import schemas
from sectionminer.defaults import MULTILINGUAL_SUPPORT, SITES
from sectionminer.functions.thresholds import min_count
from sectionminer.operators.alignment import MATCH_KEY, count_cross_site_pairs
from sectionminer.operators.entities import (
    get_latest_entity_versions,
    link_articles,
    unpivot_titles,
)
from sectionminer.operators.evidence import build_evidence, explode_site_pairs
from sectionminer.operators.revisions import (
    PAGE_KEY,
    get_current_sections,
    revision_sort_key,
)
from sectionminer.operators.sections import explode_sections
from sectionminer.operators.stop_lists import drop_lang_stop_sections
from sectionminer.runtime import checkpoint, prepare_lookup_table
from sectionminer.sources.versioned import AppendTable, KeyedTable


class SectionTable:
    """Versioned table of each article's headings and source revision. The revision is null for imported rows."""

    def __init__(self, spark: SparkSession, path: str, sites: Sequence[str] = SITES):
        self.sites = sites
        self.table = KeyedTable(spark, path, schemas.CURRENT_SECTIONS, PAGE_KEY)

    def create(self, article_sections: DataFrame) -> None:
        """Create the table from the deduplicated imported articles, unless it already exists."""
        articles = article_sections.select(*PAGE_KEY, "title", "sections").distinct()
        self.table.replace(
            articles.withColumns({"revision_id": lit(None), "edited_at": lit(None)}),
            version=0,
        )

    def apply(self, revisions: DataFrame) -> None:
        """Upsert each page's latest revision, unless the table already holds the same or a newer one.

        A revision without headings soft-deletes its page. The row remains as a tombstone, hidden from readers, so that
        a late-arriving older revision cannot restore the page.
        """
        latest = get_current_sections(revisions.filter(col("origin").isin(*self.sites)))
        stored_revisions = (
            self.table.read()
            .filter(col("revision_id").isNotNull())
            .select(*PAGE_KEY, revision_sort_key().alias("seen"))
        )
        is_newer = col("seen").isNull() | (revision_sort_key() > col("seen"))
        changes = checkpoint(
            latest.join(stored_revisions, PAGE_KEY, "left").filter(is_newer)
        )
        if not changes.isEmpty():
            self.table.upsert(changes)

    def read(self, as_of: int | None = None) -> DataFrame:
        """Return one row per non-deleted article, at the latest version or at version ``as_of``."""
        return self._existing(self.table.read(as_of))

    def read_both(self, from_version: int, to_version: int) -> DataFrame:
        """Return the articles of both versions. ``signs`` is [-1] for old rows, [1] for new and [-1, 1] if unchanged."""
        changed = self.table.upserted(from_version, to_version)
        flagged = self.read(from_version).join(
            changed.select(*PAGE_KEY, lit([-1]).alias("signs")), PAGE_KEY, "left"
        )
        old_rows = flagged.withColumn("signs", coalesce("signs", lit([-1, 1])))
        return old_rows.unionByName(
            self._existing(changed).withColumn("signs", lit([1]))
        )

    @staticmethod
    def _existing(df: DataFrame) -> DataFrame:
        is_active = col("revision_id").isNull() | (size("sections") > 0)
        return df.filter(is_active).select(
            *PAGE_KEY, "title", "sections", "revision_id"
        )


class LinkTable:
    """Versioned table of each entity's titles and source dump line. The line number is null for imported rows."""

    def __init__(self, spark: SparkSession, path: str, sites: Sequence[str] = SITES):
        self.sites = sites
        schema = f"{schemas.links(sites)}, line_no bigint, is_linked boolean"
        self.table = KeyedTable(spark, path, schema, ["entity_id"])

    def create(self, links: DataFrame) -> None:
        """Create the table from the deduplicated imported links, unless it already exists."""
        distinct_links = links.select("entity_id", *self.sites).distinct()
        self.table.replace(
            distinct_links.withColumns({"line_no": lit(None), "is_linked": lit(True)}),
            version=0,
        )

    def apply(self, entities: DataFrame) -> None:
        """Upsert a newer dump. An entity's last line replaces all its rows, or soft-deletes it if too few links remain."""
        self.table.upsert(get_latest_entity_versions(entities, self.sites))

    def read(self) -> DataFrame:
        """Return the current links."""
        return self.table.read().filter("is_linked").drop("is_linked")


class MatchCounts:
    """Entity counts per cross-language heading pair, maintained incrementally from a ``SectionTable``.

    Counts below the threshold are stored too, since a later revision can push them over it. Each version of the counts
    shares its number with the section table version that it reflects, so no change is counted twice. The links and the
    stop list must not change during the lifetime of the table.

    Pairs far outnumber headings, so they are stored and merged as integer ids, and only matches are decoded to text.
    A heading's id never changes, and is written before any count that references it.
    """

    _IDS = ("id_a", "id_b")
    _SITES = ("site_a", "site_b")

    def __init__(
        self,
        path: str,
        sections: SectionTable,
        links: DataFrame,
        stop_headings: DataFrame,
    ):
        self.sections = sections
        self.links = links
        self.stop_headings = stop_headings
        spark = links.sparkSession
        self.headings = AppendTable(
            spark, f"{path}/headings", "heading_id bigint, lang string, heading string"
        )
        # Rows with negative ids hold each language pair's entity count. Sharing the table keeps updates atomic.
        self.table = KeyedTable(
            spark, f"{path}/pairs", "id_a bigint, id_b bigint, freq bigint", self._IDS
        )

    def refresh(self) -> int:
        """Sync with the section table and return its version. Only entities with a changed article are recounted."""
        counts_version = self.table.version
        sections_version = self.sections.table.version
        if sections_version < 0:
            raise ValueError("The table of headings has not been created yet.")
        if counts_version < 0:
            articles = self.sections.read(sections_version).withColumn(
                "signs", lit([1])
            )
            self.table.replace(
                self._count(articles, self.links, sections_version), sections_version
            )
        elif counts_version < sections_version:
            articles = self.sections.read_both(counts_version, sections_version)
            deltas = self._count(
                articles,
                self._links_affected(articles.filter(size("signs") == 1)),
                sections_version,
            )
            self.table.add(deltas.filter(col("freq") != 0), sections_version)
        return sections_version

    def matches(self, min_support: float = MULTILINGUAL_SUPPORT) -> DataFrame:
        """Return the current matches, identical to those of a full recomputation."""
        thresholds = prepare_lookup_table(self._thresholds(min_support, None, "needed"))
        pairs = self._with_sites(self.table.read().filter(col("id_a") >= 0)).join(
            thresholds, list(self._SITES)
        )
        return self._named(pairs.filter(col("freq") >= col("needed"))).select(
            *MATCH_KEY, "freq"
        )

    def compare(
        self,
        from_version: int,
        to_version: int,
        min_support: float = MULTILINGUAL_SUPPORT,
    ) -> DataFrame:
        """Return the matches of either version, with both counts and a ``status`` of ``new``, ``lost`` or ``kept``."""
        id_cols = list(self._IDS)
        site_cols = list(self._SITES)
        old_thresholds = self._thresholds(min_support, from_version, "needed_before")
        thresholds = prepare_lookup_table(
            old_thresholds.join(
                self._thresholds(min_support, to_version, "needed_after"),
                site_cols,
                "full",
            )
        )
        count_dfs = (
            self.table.read(from_version),
            self.table.upserted(from_version, to_version),
        )
        old_counts, changed_counts = (df.filter(col("id_a") >= 0) for df in count_dfs)

        # Nearly all stored pairs are rare, so join only those that reach a threshold in either version.
        min_threshold = least("needed_before", "needed_after")
        frequent = (
            self._with_sites(old_counts.union(changed_counts))
            .join(thresholds, site_cols)
            .filter(col("freq") >= min_threshold)
        )
        candidates = prepare_lookup_table(frequent.select(*id_cols))
        old_counts, changed_counts = (
            df.join(candidates, id_cols, "left_semi")
            for df in (old_counts, changed_counts)
        )
        counts = (
            old_counts.withColumnRenamed("freq", "freq_before")
            .join(changed_counts, id_cols, "full")
            .withColumn("freq_after", coalesce("freq", "freq_before"))
            .transform(self._with_sites)
            .join(thresholds, site_cols)
        )
        was_match = col("freq_before") >= col("needed_before")
        is_match = col("freq_after") >= col("needed_after")
        status = (
            when(was_match & is_match, "kept")
            .when(is_match, "new")
            .when(was_match, "lost")
        )
        all_matches = self._named(counts.filter(was_match | is_match))
        comparison = all_matches.select(
            *MATCH_KEY, "freq_before", "freq_after", status.alias("status")
        )
        return comparison.fillna(0)

    def _with_sites(self, counts: DataFrame) -> DataFrame:
        n_sites = lit(len(self.sections.sites))
        return counts.withColumns(
            {f"site_{side}": pmod(f"id_{side}", n_sites) for side in "ab"}
        )

    def _named(self, counts: DataFrame) -> DataFrame:
        headings = self.headings.read()
        headings_a, headings_b = (
            headings.toDF(f"id_{side}", f"lang_{side}", f"heading_{side}")
            for side in "ab"
        )
        return counts.join(headings_a, "id_a").join(headings_b, "id_b")

    def _thresholds(
        self, min_support: float, as_of: int | None, output_col: str
    ) -> DataFrame:
        """Return the minimum count required for a match, with one row per site pair."""
        totals = self._with_sites(self.table.read(as_of).filter(col("id_a") < 0))
        return totals.select(
            *self._SITES,
            min_count(col("freq"), min_support, at_least=1).alias(output_col),
        )

    def _links_affected(self, changed_articles: DataFrame) -> DataFrame:
        """Return all link rows of the entities that reference a changed page by its old or new title."""
        titles = changed_articles.select("origin", "title").distinct()
        entity_ids = (
            link_articles(titles, unpivot_titles(self.links, self.sections.sites))
            .select("entity_id")
            .distinct()
        )
        return checkpoint(self.links.join(entity_ids, "entity_id", "left_semi"))

    def _count(self, articles: DataFrame, links: DataFrame, version: int) -> DataFrame:
        """Compute count deltas for the linked entities, weighted by the articles' ``signs``. Also writes new headings."""
        sites = self.sections.sites
        # The articles are already deduplicated, so only duplicate links could cause join fan-out.
        linked_articles = link_articles(
            articles, unpivot_titles(links, sites).distinct()
        ).withColumn("sign", explode("signs"))
        section_rows = explode_sections(
            linked_articles.withColumn("entity_id", struct("entity_id", "sign"))
        )
        section_rows = drop_lang_stop_sections(section_rows, self.stop_headings)
        evidence = build_evidence(
            section_rows, sites, min_support=0.0, known=self.headings.read()
        )
        self.headings.append(evidence.headings.filter("is_new"), version)

        weight = col("entity_id.sign")
        site_pairs = explode_site_pairs(evidence.baskets, len(sites))
        totals = site_pairs.groupBy(
            *(col(site_col) - len(sites) for site_col in self._SITES)
        ).agg(F.sum(weight))
        return count_cross_site_pairs(evidence, weight).union(totals)
