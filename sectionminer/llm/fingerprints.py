"""Fingerprint documents with Merkle trees, using only built-in Spark functions.

Each line of a text is a paragraph. Consecutive paragraphs form sections, which are the children of the root. Sentences
are the leaves, so a small edit to a long paragraph produces a small diff. Two texts are equal if and only if their root
digests are, and an edit changes only the digests of its ancestors.

A section starts at a heading or after a blank line. To split unstructured text too, one also starts after any paragraph
whose digest begins with one of four of the 16 hex digits (content-defined chunking). These boundaries depend on content
rather than position, so inserting a paragraph leaves the neighboring sections unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from sectionminer.llm.documents import sanitize_text

_HEADING = r"^(#{1,6} |==)"
_BLANK = r"^\s*$"
# Splits a paragraph losslessly. Terminators in a sentence's first 16 characters are ignored, which bounds the number of
# leaves, and a sentence without a terminator ends after 200 characters. An empty paragraph is one empty sentence.
_SENTENCE = r"(?s)\A\z|.{1,16}[^.!?。！？]{0,184}[.!?。！？]* *"
_BOUNDARY_DIGITS = ("0", "1", "2", "3")
_DIGEST_CHARS = 64


def with_merkle_trees(
    docs: DataFrame, text_col: str = "text", output_col: str = "tree"
) -> DataFrame:
    """Add the Merkle tree of the full text in ``text_col`` as ``output_col``, replacing any column of that name.

    A tree has a ``root`` digest and ``sections``. A section has a ``digest``, the zero-based index of its ``first``
    paragraph, and its ``paragraphs``. Each paragraph, and each of its ``sentences``, has a ``digest`` and ``n_chars``.
    A null text is treated as empty, which yields one empty paragraph. Rows are processed independently, so duplicate
    rows, null ids and empty DataFrames need no special handling.
    """
    return docs.withColumn(
        output_col, _let(split(sanitize_text(text_col), "\n"), _build_tree)
    )


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the weighted Dice similarity of two texts' sentences: 1 for equal texts, 0 if they have none in common.

    Sentences are deduplicated within each text and weighted by their length plus one.
    """
    leaves = _distinct_leaves(tree)
    other_leaves = _distinct_leaves(other)
    similarity = (
        2
        * _weight(array_intersect(leaves, other_leaves))
        / (_weight(leaves) + _weight(other_leaves))
    )
    return when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def diff_paragraphs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the paragraphs ``removed`` or ``added`` between two versions of a table of ``doc_id`` and ``tree``.

    Only roots and sections with no matching digest in the document's other version are expanded. The output columns are
    ``doc_id``, ``change``, ``section_no``, ``paragraph_no`` and ``n_chars``; positions refer to the version containing
    the paragraph. Paragraphs that only moved are not reported. A document that is missing from one version, or has a
    null id, is reported as entirely removed or added.
    """
    return _union_changes(
        _find_changed_paragraphs(before, after), "section_no", "paragraph_no", "n_chars"
    )


def diff_sentences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the sentences that differ between the removed and added paragraphs from ``diff_paragraphs``.

    ``sentence_no`` is the zero-based index within the paragraph, and ``n_chars`` is the length of the sentence.
    """
    position_cols = ("section_no", "paragraph_no")
    sentences = posexplode("sentences").alias("sentence_no", "sentence")
    versions = [
        df.select("doc_id", *position_cols, sentences).select("*", "sentence.*")
        for df in _find_changed_paragraphs(before, after)
    ]
    return _union_changes(
        _find_unmatched_nodes(*versions), *position_cols, "sentence_no", "n_chars"
    )


def _find_changed_paragraphs(
    before: DataFrame, after: DataFrame
) -> tuple[DataFrame, DataFrame]:
    versions = [
        df.select("doc_id", col("tree.root").alias("digest"), "tree.sections")
        for df in (before, after)
    ]
    versions = [
        df.select(
            "doc_id", posexplode("sections").alias("section_no", "section")
        ).select("*", "section.*")
        for df in _find_unmatched_nodes(*versions)
    ]
    paragraph_no = (col("first") + col("pos")).alias("paragraph_no")
    versions = [
        df.select("doc_id", "section_no", "first", posexplode("paragraphs")).select(
            "*", paragraph_no, "col.*"
        )
        for df in _find_unmatched_nodes(*versions)
    ]
    return _find_unmatched_nodes(*versions)


def _union_changes(versions: tuple[DataFrame, DataFrame], *columns: str) -> DataFrame:
    removed, added = (
        df.select("doc_id", lit(change).alias("change"), *columns)
        for change, df in zip(("removed", "added"), versions, strict=True)
    )
    return removed.unionByName(added)


def _find_unmatched_nodes(
    before: DataFrame, after: DataFrame
) -> tuple[DataFrame, DataFrame]:
    join_keys = ["doc_id", "digest"]
    return before.join(after, join_keys, "left_anti"), after.join(
        before, join_keys, "left_anti"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in an array lambda, it is recomputed per element."""
    return transform(array(value), body)[0]


def _digest(level: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix, so that digests from different tree levels cannot collide."""
    return sha2(concat_ws("", lit(f"{level}:"), content), 256)


def _build_tree(lines: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return struct(
            _digest("sentence", sentence).alias("digest"),
            length(sentence).alias("n_chars"),
        )

    def build_paragraph(line: Column) -> Column:
        n_chars = length(line).alias("n_chars")
        return _let(
            transform(regexp_extract_all(line, lit(_SENTENCE), 0), build_leaf),
            lambda leaves: struct(
                _digest("paragraph", leaves["digest"]).alias("digest"),
                n_chars,
                leaves.alias("sentences"),
            ),
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _digest("root", sections["digest"]).alias("root"),
            sections.alias("sections"),
        )

    return _let(
        _let(
            transform(lines, build_paragraph),
            lambda paragraphs: _build_sections(lines, paragraphs),
        ),
        build_root,
    )


def _build_sections(lines: Column, paragraphs: Column) -> Column:
    def is_section_start(idx: Column) -> Column:
        follows_boundary = substring(get(paragraphs, idx - 1)["digest"], 1, 1).isin(
            *_BOUNDARY_DIGITS
        )
        return (
            (idx == 0)
            | follows_boundary
            | get(lines, idx - 1).rlike(_BLANK)
            | lines[idx].rlike(_HEADING)
        )

    def build_section(start: Column, next_start: Column) -> Column:
        return _let(
            F.slice(
                paragraphs, start + 1, coalesce(next_start, size(paragraphs)) - start
            ),
            lambda children: struct(
                _digest("section", children["digest"]).alias("digest"),
                start.alias("first"),
                children.alias("paragraphs"),
            ),
        )

    return _let(
        F.filter(sequence(lit(0), size(lines) - 1), is_section_start),
        lambda starts: transform(
            starts, lambda start, idx: build_section(start, get(starts, idx + 1))
        ),
    )


def _distinct_leaves(tree: Column) -> Column:
    """Return distinct leaves as digest + length strings. Spark compares strings by hashing, but structs pairwise."""
    leaves = flatten(flatten(tree["sections"]["paragraphs"])["sentences"])
    return array_distinct(
        transform(
            leaves, lambda leaf: concat(leaf["digest"], leaf["n_chars"].cast("string"))
        )
    )


def _weight(leaves: Column) -> Column:
    return aggregate(
        leaves,
        lit(0).cast("bigint"),
        lambda total, leaf: total
        + substr(leaf, lit(_DIGEST_CHARS + 1)).cast("bigint")
        + 1,
    )
