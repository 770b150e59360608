"""Alignment evidence: one compact basket per entity, shared by all language pairs.

A match cannot be more frequent than either of its headings, so headings below the threshold in every language pair
are pruned before the baskets are built. In each pair, at most (mean headings per entity) / support headings can reach
the threshold, regardless of data size. This bounds the size of every basket, even for an entity with very many
articles, and of every table that is joined to the baskets.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
)

from sectionminer.defaults import MULTILINGUAL_SUPPORT, SITES
from sectionminer.functions.sites import site_position
from sectionminer.functions.thresholds import required_count
from sectionminer.runtime import broadcast_if_small, checkpoint, with_unique_ids

# An entity's sites are stored as a bitmask in a signed 64-bit integer.
MAX_SITES = 63

# Counts keyed by a pair of site indices, lower index first.
CountsBySitePair = dict[tuple[int, int], int]


@dataclass(frozen=True)
class AlignmentEvidence:
    """Heading IDs and per-entity baskets. Sites are identified by their zero-based index in ``sites``.

    ``headings`` maps each ``lang`` and ``heading`` to a ``heading_id``, which also encodes the site index.
    ``baskets`` has one row per multilingual ``entity_id``, with its sorted ``heading_ids`` and a ``site_mask``
    bitmask of every site in which it has a heading, including headings too rare to be assigned an ID.
    ``pair_sizes`` and ``thresholds`` hold each site pair's shared entity count and minimum match count.
    """

    sites: Sequence[str]
    headings: DataFrame
    baskets: DataFrame
    pair_sizes: CountsBySitePair
    thresholds: CountsBySitePair

    def site_of(self, heading_id: Column | str) -> Column:
        """Return the site index encoded in a heading ID."""
        return pmod(heading_id, lit(len(self.sites))).cast("int")

    def site_name(self, site: Column) -> Column:
        """Return the site name for a site index."""
        return get(lit(list(self.sites)), site)

    def pair_size(self, site_a: Column, site_b: Column) -> Column:
        """Return the number of entities with a heading in both sites."""
        return _lookup_by_site_pair(self.pair_sizes, site_a, site_b, len(self.sites))

    def threshold(self, site_a: Column, site_b: Column) -> Column:
        """Return the minimum count required for a match between the two sites."""
        return _lookup_by_site_pair(self.thresholds, site_a, site_b, len(self.sites))

    def of_pair(
        self, values: CountsBySitePair, site_a: Column, site_b: Column
    ) -> Column:
        """Look up the value for a site pair, defaulting to 0."""
        return _lookup_by_site_pair(values, site_a, site_b, len(self.sites))

    def with_partner_sites(self, df: DataFrame, heading_id_col: str) -> DataFrame:
        """Explode each row into one row per ``partner`` site in its ``site_mask``, excluding the heading's own site."""
        return _explode_partner_sites(df, self.site_of(heading_id_col), len(self.sites))

    def baskets_by_site(self) -> DataFrame:
        """Return one row per basket and site in it, with that site's ``own_ids`` and later sites' ``later_ids``."""
        site = col("site")
        split_ids = struct(
            F.filter(
                "heading_ids", lambda heading_id: self.site_of(heading_id) == site
            ).alias("own_ids"),
            F.filter(
                "heading_ids", lambda heading_id: self.site_of(heading_id) > site
            ).alias("later_ids"),
        )
        per_site = self.baskets.withColumn(
            "site", _explode_site_indices(len(self.sites))
        ).filter(has_site(site))
        return per_site.select("entity_id", "site_mask", inline(array(split_ids)))

    def heading_counts(self) -> DataFrame:
        """Count the entities (``n_entities``) that have each ``heading_id`` and any heading in the ``partner`` site."""
        exploded = self.baskets.select(
            "site_mask", explode("heading_ids").alias("heading_id")
        )
        partners = self.with_partner_sites(exploded, "heading_id")
        return partners.groupBy("heading_id", "partner").agg(
            count("*").alias("n_entities")
        )

    def named(self, pairs: DataFrame) -> DataFrame:
        """Add ``lang_a``, ``heading_a``, ``lang_b`` and ``heading_b`` by joining on ``id_a`` and ``id_b``."""
        return pairs.join(self._side("a"), "id_a").join(self._side("b"), "id_b")

    def numbered(self, matches: DataFrame) -> DataFrame:
        """Add ``id_a`` and ``id_b`` by joining on language and heading; they are null for headings without an ID."""
        with_id_a = matches.join(self._side("a"), ["lang_a", "heading_a"], "left")
        return with_id_a.join(self._side("b"), ["lang_b", "heading_b"], "left")

    def _side(self, side: str) -> DataFrame:
        headings = self.headings.select("heading_id", "lang", "heading")
        return headings.toDF(f"id_{side}", f"lang_{side}", f"heading_{side}")


def has_site(site: Column | str) -> Column:
    """Check whether the bit for the given site index is set in the row's ``site_mask``."""
    return getbit("site_mask", site) == 1


def explode_site_pairs(entities: DataFrame, n_sites: int) -> DataFrame:
    """Explode each row into one row per pair of site indices in its ``site_mask``, with ``site_a`` < ``site_b``."""
    pairs = ", ".join(
        f"struct({low} AS site_a, {high} AS site_b)"
        for low, high in combinations(range(n_sites), 2)
    )
    return entities.selectExpr("*", f"inline(array({pairs}))").filter(
        has_site("site_a") & has_site("site_b")
    )


def build_evidence(
    section_rows: DataFrame,
    sites: Sequence[str] = SITES,
    min_support: float = MULTILINGUAL_SUPPORT,
    min_baskets: int = 0,
    among: DataFrame | None = None,
    known: DataFrame | None = None,
) -> AlignmentEvidence:
    """Build alignment evidence from section rows, counting duplicate rows once.

    A match must occur in a ``min_support`` fraction of its language pair's entities, and in at least ``min_baskets``.
    If ``among`` (a table of ``lang`` and ``heading``) is given, only those headings are assigned IDs. If ``known``
    (the ``headings`` of earlier evidence) is given, those headings keep their IDs and the rest are flagged ``is_new``.
    """
    if not 2 <= len(set(sites)) == len(sites) <= MAX_SITES:
        raise ValueError(
            f"Expected from 2 to {MAX_SITES} different sites, got {list(sites)}"
        )
    site = col("site")
    rows = section_rows.select(
        "entity_id",
        (site_position("lang", sites) - 1).cast("int").alias("site"),
        "heading",
    )
    rows = checkpoint(rows.filter(site >= 0))
    site_mask = expr("bit_or(shiftleft(1L, site)) AS site_mask")
    is_multilingual = bit_count("site_mask") > 1
    entities = checkpoint(
        rows.groupBy("entity_id").agg(site_mask).filter(is_multilingual)
    )

    # Only one count per site pair is collected to the driver.
    sizes = (
        explode_site_pairs(entities, len(sites))
        .groupBy("site_a", "site_b")
        .count()
        .collect()
    )
    pair_sizes = {(site_a, site_b): size for site_a, site_b, size in sizes}
    thresholds = {
        pair: required_count(size, min_support, min_baskets)
        for pair, size in pair_sizes.items()
    }

    frequent_headings = _find_frequent_headings(rows, entities, thresholds, len(sites))
    frequent_headings = frequent_headings.withColumn(
        "lang", get(lit(list(sites)), site)
    )
    if among is not None:
        frequent_headings = frequent_headings.join(
            among, ["lang", "heading"], "left_semi"
        )
    headings = broadcast_if_small(
        _assign_heading_ids(frequent_headings, len(sites), known)
    )
    baskets = (
        rows.join(headings, ["site", "heading"], "left")
        .groupBy("entity_id")
        .agg(site_mask, sort_array(collect_set("heading_id")).alias("heading_ids"))
        .filter(is_multilingual)
    )
    return AlignmentEvidence(
        sites, headings, checkpoint(baskets), pair_sizes, thresholds
    )


def _assign_heading_ids(
    headings: DataFrame, n_sites: int, known: DataFrame | None
) -> DataFrame:
    heading_id = col("number") * n_sites + col("site")
    if known is None:
        return (
            with_unique_ids(headings, "number")
            .withColumn("heading_id", heading_id)
            .drop("number")
        )
    id_offset = (
        (known.agg(F.max("heading_id")).first()[0] or 0) // n_sites + 1
    ) * n_sites
    return (
        with_unique_ids(
            headings.join(
                known.select("heading_id", "lang", "heading"),
                ["lang", "heading"],
                "left",
            ),
            "number",
        )
        .withColumn("is_new", col("heading_id").isNull())
        .withColumn("heading_id", coalesce("heading_id", id_offset + heading_id))
        .drop("number")
    )


def _find_frequent_headings(
    rows: DataFrame, entities: DataFrame, thresholds: CountsBySitePair, n_sites: int
) -> DataFrame:
    """Return the headings that reach the threshold of at least one language pair, among that pair's entities.

    Duplicate rows can only inflate the counts, so no heading of a frequent match is lost.
    """
    if max(thresholds.values(), default=0) > 1:
        site, partner = col("site"), col("partner")
        partners = _explode_partner_sites(
            rows.join(entities, "entity_id"), site, n_sites
        )
        counts = partners.groupBy(site, "heading", partner).count()
        rows = counts.filter(
            col("count") >= _lookup_by_site_pair(thresholds, site, partner, n_sites)
        )
    return rows.select("site", "heading").distinct()


def _explode_site_indices(n_sites: int) -> Column:
    return explode(sequence(lit(0), lit(n_sites - 1)))


def _explode_partner_sites(df: DataFrame, site: Column, n_sites: int) -> DataFrame:
    partners = df.withColumn("partner", _explode_site_indices(n_sites))
    return partners.filter(has_site("partner") & (col("partner") != site))


def _lookup_by_site_pair(
    values: CountsBySitePair, site_a: Column, site_b: Column, n_sites: int
) -> Column:
    cells = (
        values.get((min(pair), max(pair)), 0)
        for pair in product(range(n_sites), repeat=2)
    )
    return get(
        expr(f"array({', '.join(f'{cell}L' for cell in cells)})"),
        site_a * n_sites + site_b,
    )
