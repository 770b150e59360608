"""Explicit schemas for all file inputs.

Schema inference would require an extra scan and misread titles that look like numbers or timestamps.
"""

from collections.abc import Sequence

from sectionminer.defaults import SITES

# Raw dumps, one record or line per row.
PAGE_RECORDS = "record_no bigint, origin string, page_xml string"
NUMBERED_LINES = "line_no bigint, raw_line string"

# Articles of a single site. The site is identified by the table name rather than a column.
SITE_ARTICLES = (
    "page_id bigint, title string, revision_id bigint, edited_at timestamp, text string"
)
ARTICLES = f"origin string, {SITE_ARTICLES}"
REVISIONS = (
    "revision_id bigint, origin string, page_id bigint, title string, "
    "edited_at timestamp, received_at timestamp, text string"
)

ARTICLE_SECTIONS = "page_id bigint, origin string, title string, sections array<string>"
MERGED_SECTIONS = "origin string, page_id bigint, revision_id bigint, title string, sections array<string>"
CURRENT_SECTIONS = "origin string, page_id bigint, revision_id bigint, edited_at timestamp, title string, sections array<string>"
LAST_REVISIONS = "page_id bigint, sections string"
ENTITY_BASKETS = "entity_id string, items array<string>"

STOP_HEADINGS = "origin string, heading string, alignment_only boolean"
HEADING_LABELS = (
    "label_id bigint, lang_a string, heading_a string, lang_b string, heading_b string, "
    "is_match boolean, held_out boolean"
)

ITEMSETS = "items array<string>, freq bigint"
STORED_RULES = "antecedent array<string>, consequent array<string>, confidence double"
MATCHES = (
    "lang_a string, lang_b string, heading_a string, heading_b string, freq bigint"
)
PAIRED_SECTIONS = "entity_id string, lang_a string, lang_b string, heading_a string, heading_b string, text_a string, text_b string"


def links(sites: Sequence[str] = SITES) -> str:
    """Return the schema of the wide link table: an entity ID and one article title column per site."""
    return ", ".join(["entity_id string", *(f"`{site}` string" for site in sites)])
