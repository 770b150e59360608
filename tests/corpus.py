"""A small wiki corpus covering edge cases. All data, including the malformed records, is synthetic."""

import bz2
import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from sectionminer.defaults import (
    ALIGNMENT_ONLY_STOP_HEADINGS,
    BASE_STOP_HEADINGS,
    SITES,
)

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

# The first two headings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_HEADINGS = [
    "Ａ",
    "\U0001f3b2",
    "",
    'say "x" \\ y',
    "a:b",
    "tab\there",
    "Maße",
    "[[Link]]",
    "منابع",
    "Note",
]
TOPICS = ["history", "life", "works", "géographie", "climate", "plot", "cast"]


def page_xml(
    page_id,
    title: str,
    text: str = "Text.",
    ns=0,
    redirect: str | None = None,
    revision_id=1,
) -> str:
    title_attr = f" title={quoteattr(redirect)}" if redirect else ""
    redirect_tag = "" if redirect is None else f"<redirect{title_attr} />"
    return (
        f"<page>\n  <title>{escape(title)}</title>\n  <ns>{ns}</ns>\n  <id>{page_id}</id>\n  {redirect_tag}"
        f"<revision>\n<id>{revision_id}</id><timestamp>2024-03-01T10:00:00Z</timestamp>"
        f"<contributor><id>77</id></contributor>"
        f'<text xml:space="preserve">{escape(text, {chr(13): "&#13;"})}</text></revision>\n</page>'
    )


def make_entity_line(entity_id: str | None, titles: Mapping[str, str]) -> str:
    sitelinks = {site: {"site": site, "title": title} for site, title in titles.items()}
    return (
        json.dumps(
            {"claims": {"P1": [{"id": "Q0"}]}, "id": entity_id, "sitelinks": sitelinks}
        )
        + ","
    )


def make_page_text(headings: Iterable[str]) -> str:
    return "Intro." + "".join(f"\n== {heading} ==\nBody." for heading in headings)


def write_page_dump(path: Path, records: Iterable[str]) -> str:
    document = "\n".join(
        [
            "<mediawiki>",
            "<siteinfo><sitename>Test</sitename></siteinfo>",
            *records,
            "</mediawiki>",
        ]
    )
    path.write_bytes(bz2.compress(document.encode(), compresslevel=1))
    return str(path)


def write_entity_dump(path: Path, lines: Iterable[str]) -> str:
    path.write_bytes(bz2.compress("\n".join(["[", *lines, "]"]).encode()))
    return str(path)


def make_stop_heading_rows() -> list[tuple]:
    stop_lists = ((False, BASE_STOP_HEADINGS), (True, ALIGNMENT_ONLY_STOP_HEADINGS))
    return [
        (site, heading, flag)
        for flag, sites in stop_lists
        for site, headings in sites.items()
        for heading in headings
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(7)
    titles, outlines = {}, {}
    for i in range(70):
        # Entities with nearby IDs share a title across different sites.
        sites = rng.sample(SITES[:4], rng.randint(1, 4)) + rng.sample(
            [*SITES[4:6], "frxwiki"], rng.randint(0, 1)
        )
        titles[f"Q{i}"] = {
            site: f"Page {i + len(site) + ord(site[0])}" for site in sites
        }
        topics = rng.sample(TOPICS, rng.randint(0, 3))
        for site in sites:
            outlines[site, i, titles[f"Q{i}"][site]] = _make_outline(rng, site, topics)
    return {
        "page_dump": _make_page_dump(outlines),
        "entity_dump": _make_entity_dump(titles),
        "article_revisions": _make_revisions(rng, outlines),
        "article_sections": _make_article_sections(outlines),
        "entity_links": _make_entity_links(titles),
        "last_revisions": _make_last_revisions(rng),
        "basket_lines": _make_basket_lines(rng),
        "stop_headings": make_stop_heading_rows(),
        "heading_labels": _make_labels(rng),
    }


def _make_heading(site: str, topic: str) -> str:
    return topic if site == "enwiki" else f"{topic} {site[:2]}"


def _make_outline(rng: random.Random, site: str, topics: list[str]) -> list[str]:
    headings = [_make_heading(site, topic) for topic in topics if rng.random() < 0.85]
    headings += rng.sample(
        [*EDGE_CASE_HEADINGS, *headings, "Other", "Referenties"], rng.randint(0, 2)
    )
    return headings + list(BASE_STOP_HEADINGS.get(site, ()))[: rng.randint(0, 1)]


def _make_page_dump(outlines: dict) -> list[tuple]:
    records = [
        (site, page_xml(*page, make_page_text(outline)))
        for (site, *page), outline in outlines.items()
    ]
    edge_cases = [
        page_xml(900, "Talk & more", ns=1),
        page_xml(901, "Old name", redirect="Older name"),
        page_xml(902, "Older name", redirect="Blank"),
        page_xml(903, "Loop", redirect="Loop"),
        page_xml(904, "Nowhere", redirect=""),
        page_xml(905, "Blank", text=""),
        page_xml(906, "Spaces", text=" \n "),
        page_xml(907, "", text=make_page_text(["untitled"])),
        page_xml(908, "2024", text="==a==\n==b==\r\n==c==", revision_id="x"),
        page_xml("9x", "Bad id"),
        page_xml(910, "No namespace", ns=""),
        page_xml(911, "Bare ampersand").replace("Text.", "a & b"),
        page_xml(912, "Lost inner tag").replace("</text>", ""),
        page_xml(913, "Lost outer tag").replace("</page>", ""),
    ]
    records = [*(("enwiki", record) for record in edge_cases), *records, *records[:3]]
    return [(record_no, *record) for record_no, record in enumerate(records)]


def _make_entity_dump(titles: dict) -> list[tuple]:
    lines = [
        make_entity_line(entity_id, links)
        for entity_id, links in titles.items()
        if entity_id != "Q3"
    ]
    edge_cases = [
        "",
        lines[0],
        lines[1][:-9],
        make_entity_line(None, titles["Q2"]),
        make_entity_line("Q5", {"enwiki": "Only one"}),
        make_entity_line("Q900", {"enwiki": "Old name", "itwiki": "Missing"}),
        make_entity_line("Q901", {"enwiki": "Loop", "itwiki": "", "jawiki": "日本"}),
        '{"id":"Q902","sitelinks":{"enwiki":{"title":"Nowhere"},"itwiki":null,"dewiki":{}}},',
        '{"id":"Q6","sitelinks":[]},',
        '{"id":"Q903"}',
    ]
    return list(enumerate(["[", *lines, *edge_cases, "]"]))


def _make_revisions(rng: random.Random, outlines: dict) -> list[tuple]:
    pages = [
        *rng.sample(list(outlines), 25),
        ("enwiki", 800, "New page"),
        ("frxwiki", 800, "Elsewhere"),
    ]
    revisions = []
    for site, page_id, title in [*pages, *[pages[-2]] * 12]:
        outline = [_make_heading(site, topic) for topic in rng.sample(TOPICS, 2)]
        for _ in range(rng.randint(1, 4)):
            outline = [
                outline[1],
                _make_heading(site, rng.choice(TOPICS + EDGE_CASE_HEADINGS)),
            ]
            text = rng.choice(
                [make_page_text(outline)] * 6
                + [None, "", "==a==\n==b==\n=== c ===\nx == y == z"]
            )
            edited_at = START_TIME + timedelta(minutes=20 * rng.randint(0, 150))
            delay = rng.choice(
                [timedelta(seconds=3)] * 4
                + [timedelta(days=1), timedelta(days=1, seconds=1)]
            )
            revision_title = rng.choice([title] * 6 + [None, f"{title} (moved)"])
            revisions.append(
                (
                    len(revisions),
                    site,
                    page_id,
                    revision_title,
                    edited_at,
                    edited_at + delay,
                    text,
                )
            )
    # Give some entities a revision on every site where they have a page.
    cross_site_revisions = [
        (1000 + i, *page, START_TIME, START_TIME, make_page_text(outline))
        for i, (page, outline) in enumerate(outlines.items())
        if page[1] % 5 == 0
    ]
    return [*revisions, *rng.sample(revisions, 8), *cross_site_revisions]


def _make_article_sections(outlines: dict) -> list[tuple]:
    articles = [
        (
            page_id,
            site,
            title,
            [heading.upper() for heading in outline] + [None] * (page_id % 9 == 0),
        )
        for (site, page_id, title), outline in outlines.items()
    ]
    _, site, title, _ = articles[0]
    return [
        *articles,
        *articles[:4],
        (700, site, title, ["SECOND PAGE OF THIS TITLE", "HISTORY"]),
        (701, "enwiki", None, ["HISTORY", "GEOGRAPHIE", "GE\u0301O-GRAPHIE", "..."]),
        (702, "enwiki", "Near miß", [None]),
        (703, "enwiki", "", ["LINK", "L.I.N.K.", "L.I.N.K."]),
    ]


def _make_entity_links(titles: dict) -> list[tuple]:
    links = [
        *titles.items(),
        *list(titles.items())[:5],
        ("Q3", titles["Q8"]),
        ("Q100", titles["Q9"] | {"eswiki": "Shared"}),
        ("Q20000", {"eswiki": "Shared", "enwiki": " near_MISS "}),
        ("Q101", {"enwiki": ""}),
        ("Q102", {}),
    ]
    return [
        (entity_id, *(title_by_site.get(site) for site in SITES))
        for entity_id, title_by_site in links
    ]


def _make_last_revisions(rng: random.Random) -> list[tuple]:
    templates = ["{}", "{}", "{}", "[[{}]]", "''{}''", " {}"]
    extra_headings = [
        *EDGE_CASE_HEADINGS,
        "References",
        "see also",
        "b",
        "1899",
        "1900",
        "2017",
        "2018",
    ]
    lines = [
        None,
        "",
        "\t",
        "References\tA",
        "\xa0life\t\tLIFE\x1f",
        "{''{x}}\t'''y'''",
    ]
    for _ in range(150):
        headings = sorted(
            rng.sample(TOPICS, rng.randint(1, 4)), reverse=rng.random() < 0.2
        ) + rng.sample(extra_headings, 2)
        lines.append(
            "\t".join(rng.choice(templates).format(heading) for heading in headings)
        )
    return list(enumerate(lines, start=-5))


def _make_basket_lines(rng: random.Random) -> list[tuple]:
    lines = [
        "",
        " ",
        "\t",
        "x",
        "enwiki:\titwiki:",
        *["enwiki:A\tenwiki:B\titwiki:C\tdewiki:D\tenwiki:A\t"] * 11,
    ]
    for _ in range(130):
        topics = rng.sample(TOPICS, rng.randint(1, 3))
        sites = rng.sample(SITES[:3], rng.randint(1, 3))
        tokens = [
            f"{site}:{heading.upper()}"
            for site in sites
            for heading in _make_outline(rng, site, topics)
        ]
        lines.append(
            rng.choice(["{}", "{}", "{}", " {} ", "{}\t", "{}\r"]).format(
                "\t".join(tokens)
            )
        )
    return list(enumerate(lines))


def _make_labels(rng: random.Random) -> list[tuple]:
    pairs = [
        (
            "enwiki",
            topic_a.upper(),
            site,
            _make_heading(site, topic_b).upper(),
            topic_a == topic_b,
        )
        for site in SITES[1:4]
        for topic_a in TOPICS
        for topic_b in (topic_a, rng.choice(TOPICS), rng.choice(TOPICS))
    ]
    labels = [(*pair, rng.random() < 0.3) for pair in pairs]
    labels += [
        ("enwiki", "NEVER SEEN", "eswiki", "", None, held_out)
        for held_out in (True, True, False)
    ]
    return [(label_id, *label) for label_id, label in enumerate(labels)]
