"""Default sites, thresholds and stop lists. Every job takes these as arguments."""

from string import ascii_uppercase

# The language editions. Their order determines which site of a pair is ``lang_a``.
SITES = ("enwiki", "itwiki", "dewiki", "fawiki", "nlwiki", "frwiki", "eswiki")

ARTICLE_NAMESPACE = 0

# Minimum number of languages for an entity or basket to count as multilingual.
MIN_LANGUAGES = 2

# Minimum support and confidence for single-language mining, and for multilingual mining and alignment.
SINGLE_LANGUAGE_SUPPORT = 0.00001
SINGLE_LANGUAGE_CONFIDENCE = 0.001
MULTILINGUAL_SUPPORT = 0.0002
MULTILINGUAL_CONFIDENCE = 0.005

# Minimum basket count for a frequent itemset, regardless of support. On small inputs the support thresholds above
# round up to one basket, which would make every subset of every basket frequent.
MIN_BASKETS = 5

# Tokens with at most this many occurrences are rare.
RARE_TOKEN_CUTOFF = 10

# Headings that carry no information about an English article's subject: boilerplate footer sections, and the letters
# and years used as list headings.
SINGLE_LANGUAGE_STOP_HEADINGS = (
    "REFERENCES",
    "EXTERNAL LINKS",
    "SEE ALSO",
    *ascii_uppercase,
    *(str(year) for year in range(1900, 2018)),
)

# The base stop list: each site's boilerplate footer sections. A stop heading applies only to its own site.
BASE_STOP_HEADINGS = {
    "enwiki": ("EXTERNAL LINKS", "FURTHER READING", "NOTES", "REFERENCES", "SEE ALSO"),
    "itwiki": ("ALTRI PROGETTI", "COLLEGAMENTI ESTERNI", "NOTE", "VOCI CORRELATE"),
    "dewiki": ("ANMERKUNGEN", "EINZELNACHWEISE", "SIEHE AUCH", "WEBLINKS"),
    "fawiki": ("منابع", "جستارهای وابسته"),
    "nlwiki": ("EXTERNE LINK", "EXTERNE LINKS", "ZIE OOK"),
    "frwiki": (
        "ANNEXES",
        "ARTICLES CONNEXES",
        "LIEN EXTERNE",
        "LIENS EXTERNES",
        "NOTES ET RÉFÉRENCES",
        "RÉFÉRENCES",
        "VOIR AUSSI",
    ),
    "eswiki": ("ENLACES EXTERNOS", "NOTAS", "REFERENCIAS", "VÉASE TAMBIÉN"),
}

# Headings that alignment drops in addition to the base list.
ALIGNMENT_ONLY_STOP_HEADINGS = {
    "enwiki": ("OTHER",),
    "nlwiki": ("REFERENTIES",),
}
