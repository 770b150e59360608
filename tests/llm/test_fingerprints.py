import hashlib
import random

import pytest
from pyspark.sql.functions import col

from sectionminer.llm.fingerprints import (
    tree_similarity,
    diff_paragraphs,
    diff_sentences,
    with_merkle_trees,
)
from tests.helpers import create_df, collect_rows
from tests.llm.corpus import make_random_text, read_sample_texts, create_texts_df


def reference_split_sentences(line: str) -> list[str]:
    sentences, terminators = [], ".!?。！？"
    while line:
        body_end = next(
            (pos for pos in range(16, min(len(line), 200)) if line[pos] in terminators),
            200,
        )
        remainder = line[body_end:].lstrip(terminators).lstrip(" ")
        sentences.append(line[: len(line) - len(remainder)])
        line = remainder
    return sentences or [""]


def plain_root(text: str | None) -> str:
    def sha256_hex(content: str) -> str:
        return hashlib.sha256(content.encode()).hexdigest()

    sections, at_section_boundary = [], True
    for line in (text or "").split("\n"):
        if at_section_boundary or line.startswith(("# ", "## ", "==")):
            sections.append("")
        leaf_hashes = "".join(
            sha256_hex(f"sentence:{sentence}")
            for sentence in reference_split_sentences(line)
        )
        sections[-1] += sha256_hex(f"paragraph:{leaf_hashes}")
        at_section_boundary = sections[-1][-64] in "0123" or not line.strip()
    return sha256_hex(
        "root:" + "".join(sha256_hex(f"section:{section}") for section in sections)
    )


def test_merkle_roots_match_reference_and_are_unique_per_text(spark, small_data):
    texts = [
        None,
        "",
        "\n",
        "a",
        "a\n",
        "a\r\n",
        "a\nb",
        "b\na",
        "a\n\nb",
        "a\n# b\nc\n== d ==\n😀",
        "a\na",
    ]
    texts += [
        "\r",
        "😀" * 401,
        "." * 500,
        "a. " * 90,
        "x" * 200 + "?!  y",
        "第一句话" * 5 + "。第二句\u2028话",
    ]
    texts += read_sample_texts(small_data).values()
    trees_df = with_merkle_trees(create_texts_df(spark, texts))
    roots = dict(collect_rows(trees_df.select("doc_id", "tree.root")))
    assert roots == dict(enumerate(map(plain_root, texts)))
    assert len(set(roots.values())) == len({text or "" for text in texts})


def test_similarity_is_fraction_of_text_in_shared_paragraphs(spark):
    pairs = [
        ("a\nbbb", "a\nbbb"),
        (None, ""),
        ("aaa\nbbb", "ccc"),
        ("aaa\nbbb", "bbb\nc"),
        ("x\nx\ny", "x"),
    ]
    trees_df = with_merkle_trees(
        with_merkle_trees(create_df(spark, pairs, "a string, b string"), "a", "a"),
        "b",
        "b",
    )
    assert [
        value
        for (value,) in collect_rows(
            trees_df.select(tree_similarity(col("a"), col("b")))
        )
    ] == pytest.approx([1, 1, 0, 8 / 14, 4 / 6])


def test_paragraph_diff_locates_edits_and_other_section_hashes_are_stable(spark):
    rng = random.Random(0)
    lines = [make_random_text(rng, 1) for _ in range(200)]
    edited_lines = [*lines[:10], "new", *lines[10:120], "other", *lines[121:]]
    before_df = with_merkle_trees(
        create_texts_df(spark, ["\n".join(lines), "same", "gone"])
    )
    after_df = with_merkle_trees(
        create_texts_df(spark, ["\n".join(edited_lines), "same"])
    )
    assert sorted(
        collect_rows(diff_paragraphs(before_df, after_df).drop("section_no"))
    ) == [
        (0, "added", 10, 3),
        (0, "added", 121, 5),
        (0, "removed", 120, len(lines[120])),
        (2, "removed", 0, 4),
    ]
    old_digests, new_digests = (
        set(df.filter("doc_id = 0").select("tree.sections.digest").first()[0])
        for df in (before_df, after_df)
    )
    assert len(old_digests) > 30 and len(old_digests - new_digests) <= 3


def test_edit_in_long_paragraph_affects_only_changed_sentences(spark):
    sentences = [f"This is sentence number {i:02d}. " for i in range(40)]
    edited_sentences = [
        *sentences[:7],
        "Another one has come in here! ",
        *sentences[7:30],
        *sentences[31:],
    ]
    before_df, after_df = (
        with_merkle_trees(create_texts_df(spark, ["".join(text)]))
        for text in (sentences, edited_sentences)
    )
    assert sorted(collect_rows(diff_sentences(before_df, after_df))) == [
        (0, "added", 0, 0, 7, 30),
        (0, "removed", 0, 0, 30, 28),
    ]
    joined_df = before_df.join(
        after_df.select("doc_id", col("tree").alias("other")), "doc_id"
    )
    assert joined_df.select(tree_similarity(col("tree"), col("other"))).first()[
        0
    ] == pytest.approx(78 * 29 / (79 * 29 + 31))
