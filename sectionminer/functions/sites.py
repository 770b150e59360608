"""Column expressions for site pairs. In each pair, ``lang_a`` is the site that comes first in the site order."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, arrays_zip, col, lit

LANG_PAIR_COLUMNS = ["lang_a", "lang_b"]


def site_position(site: Column | str, sites: Sequence[str]) -> Column:
    """Return the 1-based position of a site in ``sites``, or 0 if it is not listed."""
    return array_position(
        lit(list(sites)), col(site) if isinstance(site, str) else site
    )


def site_pairs(sites: Sequence[str]) -> Column:
    """Return all site pairs as an array of structs of ``lang_a`` and ``lang_b``."""
    if len(sites) < 2 or len(set(sites)) < len(sites):
        raise ValueError(f"Expected two or more different sites, got {list(sites)}")
    sites_a, sites_b = zip(*combinations(sites, 2), strict=True)
    return arrays_zip(
        lit(list(sites_a)).alias("lang_a"), lit(list(sites_b)).alias("lang_b")
    )


def site_pairs_within(langs: Column | str, sites: Sequence[str]) -> Column:
    """Return the site pairs whose sites are both in the ``langs`` array."""
    return F.filter(
        site_pairs(sites),
        lambda pair: array_contains(langs, pair["lang_a"])
        & array_contains(langs, pair["lang_b"]),
    )
