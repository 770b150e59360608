"""The command line. Each parameter of a function in ``commands`` becomes an option of its command."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from sectionminer.commands import COMMANDS
from sectionminer.queries.catalog import all_queries
from sectionminer.runtime import build_session


def _site_and_path(text: str) -> tuple[str, str]:
    site, _, path = text.partition("=")
    if not (site and path):
        raise argparse.ArgumentTypeError(f"expected SITE=PATH, got {text!r}")
    return site, path


_OPTIONS = {
    "pages": {
        "help": "each site's XML dump",
        "nargs": "+",
        "type": _site_and_path,
        "metavar": "SITE=PATH",
    },
    "entities": {"help": "the JSON entity dump"},
    "articles": {
        "help": "the output of import-articles, or a folder of tables named SITE.parquet"
    },
    "sections": {
        "help": "a table with origin, title and sections, such as the output of merge-languages"
    },
    "links": {
        "help": "a table with entity_id (or id) and a title column per site, such as the output of import-links"
    },
    "last_revisions": {
        "help": "a table whose column sections holds an article's headings, separated by tabs"
    },
    "baskets": {"help": "text files with one tab-separated basket per line"},
    "itemsets": {"help": "JSON lines with items and freq"},
    "rules": {"help": "JSON lines with antecedent, consequent and confidence"},
    "revisions": {
        "help": "a table with origin, page_id, revision_id, edited_at, title and text"
    },
    "table": {"help": "the folder of the stored table"},
    "counts": {"help": "the folder of the stored match counts"},
    "landing": {"help": "the folder in which complete files arrive"},
    "interval": {
        "help": "keep running with a batch this often, such as '1 minute'; without it, catch up and stop"
    },
    "data_dir": {"help": "the folder of the input tables"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "the folder to write to"},
    "sites": {"help": "the sites, in the order that names their pairs", "nargs": "+"},
    "stop_headings": {
        "help": "a table with origin, heading and alignment_only, to replace the built-in stop lists"
    },
    "min_support": {
        "help": "the share of the baskets that is frequent (default: %(default)s)",
        "type": float,
    },
    "min_confidence": {
        "help": "the lowest confidence of a rule (default: %(default)s)",
        "type": float,
    },
    "min_baskets": {
        "help": "the fewest baskets that are frequent (default: %(default)s)",
        "type": int,
    },
    "more_than": {
        "help": "keep the tokens with more occurrences than this (default: %(default)s)",
        "type": int,
    },
    "adjacent": {
        "help": "also find headings that directly follow another",
        "action": "store_true",
    },
    "same_language": {
        "help": "also write the frequent pairs within one language",
        "action": "store_true",
    },
    "until_stable": {"help": "repeat until no token is rare", "action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(
        prog="sectionminer", description="Mine the section headings of an encyclopedia."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in COMMANDS:
        summary = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__.replace("_", "-"), help=summary, description=summary
        )
        command.set_defaults(run=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            presence = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **presence,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active session if there is one."""
    arguments = vars(build_parser().parse_args(argv))
    run = arguments.pop("run")
    run(
        SparkSession.getActiveSession()
        or build_session(f"sectionminer {run.__name__}"),
        **arguments,
    )
