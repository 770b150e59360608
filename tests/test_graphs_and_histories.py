import random
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from sectionminer import schemas
from sectionminer.operators.graphs import connected_components
from sectionminer.operators.redirects import resolve_links
from sectionminer.operators.revisions import count_heading_renames
from sectionminer.queries.audits import heading_spelling_variants
from tests import brute_force
from tests.corpus import START_TIME, make_page_text
from tests.helpers import assert_same_rows, create_df, read_table_rows


@pytest.mark.parametrize("task_edges", [1, 100, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, task_edges):
    rng = random.Random(1)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(1500, leaf) for leaf in range(1000, 2000)]
    random_edges = [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    edges = [
        (f"Q{src}", f"Q{dst}")
        for src, dst in [
            *chain_edges,
            *star_edges,
            *random_edges,
            *random_edges,
            (9999, 9999),
        ]
    ]
    components_df = connected_components(
        create_df(spark, edges, "node string, neighbour string"), task_edges
    )
    assert_same_rows(components_df, brute_force.components(edges).items())


def test_resolve_links_handles_long_redirect_chains_broken_links_and_cycles(spark):
    redirects = [
        *((f"step {i + 1}", f"step {i}") for i in range(37)),
        *((f"dead {i + 1}", f"dead {i}") for i in range(9)),
        *((f"ring {i}", f"ring {(i + 1) % 5}") for i in range(5)),
        ("into the ring", "ring 3"),
        ("step 0", "ring 0"),
        ("fork", "step 2"),
        ("fork", "step 1"),
        ("fork", None),
        ("no target", None),
    ]
    pages = [("enwiki", 0, title, True, target) for title, target in redirects]
    non_redirects = [
        ("enwiki", 0, "step 0"),
        ("enwiki", 1, "dead 0"),
        ("itwiki", 0, "dead 0"),
    ]
    pages += [(*page, False, None) for page in non_redirects]
    expected = {
        "step 0": ("direct", "step 0", 0),
        "step 37": ("redirected", "step 0", 37),
        "fork": ("redirected", "step 0", 2),
        "dead 9": ("broken", None, None),
        "no target": ("broken", None, None),
        "unknown": ("broken", None, None),
        "ring 1": ("loop", None, None),
        "into the ring": ("loop", None, None),
    }
    links = [("Q1", "enwiki", title) for title in [*expected, "fork"]]
    resolved_df = resolve_links(
        create_df(spark, links, "entity_id string, lang string, title string"),
        create_df(
            spark,
            pages,
            "origin string, ns bigint, title string, is_redirect boolean, redirect_title string",
        ),
    )
    assert_same_rows(
        resolved_df,
        [
            ("Q1", "enwiki", title, *resolution)
            for title, resolution in expected.items()
        ],
    )


@pytest.mark.parametrize("n_slices", [1, 7, 150])
def test_heading_renames_are_independent_of_slice_count(spark, n_slices):
    rng = random.Random(1)
    outlines = [frozenset(rng.sample("ABCD", rng.randint(0, 2))) for _ in range(200)]
    history = sorted(
        (rng.randrange(150), revision_id, outline)
        for revision_id, outline in enumerate(outlines)
    )
    revisions = [
        (
            revision_id,
            "enwiki",
            1,
            "Title",
            START_TIME + timedelta(seconds=offset_seconds),
            START_TIME,
            make_page_text(headings),
        )
        for offset_seconds, revision_id, headings in rng.sample(history, 200)
        + history[:20]
    ]
    changes = [
        (before - after, after - before)
        for (_, _, before), (_, _, after) in pairwise(history)
    ]
    expected = Counter(
        (*removed, *added)
        for removed, added in changes
        if len(removed) == len(added) == 1
    )
    renames_df = count_heading_renames(
        create_df(spark, revisions, schemas.REVISIONS), n_slices
    )
    assert_same_rows(
        renames_df,
        [("enwiki", *rename, count, 1) for rename, count in expected.items()],
    )


@pytest.mark.parametrize("tables", ["odd_data", "medium_data", "empty_data"])
def test_spelling_variants_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(Counter)
    for _, origin, _, sections in set(read_table_rows(data_dir, "article_sections")):
        for heading in filter(None, sections):
            normalized = "".join(
                c
                for c in unicodedata.normalize("NFD", heading)
                if unicodedata.category(c)[0] in "LN"
            )
            groups[origin, normalized][heading] += 1
    expected = [
        (origin, heading, count, max(sorted(spelling_counts), key=spelling_counts.get))
        for (origin, normalized), spelling_counts in groups.items()
        if normalized and len(spelling_counts) > 1
        for heading, count in spelling_counts.items()
    ]
    assert_same_rows(heading_spelling_variants(spark, data_dir), expected)
