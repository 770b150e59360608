"""Test reading, writing and validating dumps. All malformed XML and JSON in this module is synthetic."""

import bz2
import json
import random
from datetime import UTC, datetime
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.errors import AnalysisException

from sectionminer import schemas
from sectionminer.operators.articles import catalogue_pages
from sectionminer.operators.entities import classify_entity_status, sitelinks_to_long
from sectionminer.plans import imports
from sectionminer.queries import dumps as queries
from sectionminer.sources import dumps
from sectionminer.sources.tables import list_site_partitions
from tests.corpus import page_xml, write_page_dump
from tests.helpers import assert_same_rows, create_df, collect_rows, write_tables

SAMPLE_PAGE_XML = page_xml(1, "Title")


def parse_page_records(spark, records):
    return dumps.parse_pages(
        create_df(spark, [(record,) for record in records], "page_xml string")
    )


def generate_mutations(text: str, insertions: list[str], count: int) -> list[str]:
    """Return copies of the text, each with a random substring deleted, inserted or replaced."""
    rng = random.Random(1)
    spans = [
        (rng.randrange(len(text) + 1), rng.choice([0, 0, 1, 1, 2, 8, 30, 999]))
        for _ in range(count)
    ]
    return [
        text[:start] + rng.choice(["", *insertions]) + text[start + length :]
        for start, length in spans
    ]


def test_fuzzed_pages_match_strict_xml_parser(spark):
    def parse_strict(record):
        try:
            page = ElementTree.fromstring(record)
            numeric_fields = int(page.findtext("ns")), int(page.findtext("id"))
        except (ElementTree.ParseError, TypeError, ValueError):
            return []
        title = page.findtext("title") or None
        text = page.findtext("revision/text") or None
        return [
            (record, *numeric_fields, title, page.find("redirect") is not None, text)
        ]

    insertions = [
        *"<>&\"'/= \n1-x\x01\ufffe",
        "&amp;",
        "&#0;",
        "<!--",
        "]]>",
        "</page>",
        "\U0001f3b2",
    ]
    records = generate_mutations(
        page_xml(12, "A & B", "== x ==\n<y>", redirect="C"), insertions, 20_000
    )
    valid_df = parse_page_records(spark, records).filter("is_valid")
    valid_df = valid_df.select(
        "page_xml", "ns", "page_id", "title", "is_redirect", "revision.text"
    )
    actual = set(collect_rows(valid_df))
    expected = {page for record in records for page in parse_strict(record)}
    assert actual == expected


def test_all_readers_agree_on_cdata_comments_and_forbidden_characters(spark, tmp_path):
    text_by_xml = {
        SAMPLE_PAGE_XML.replace(
            "Text.", "a<![CDATA[<page> & <page >]]>b"
        ): "a<page> & <page >b",
        SAMPLE_PAGE_XML.replace(
            "Text.", "<![CDATA[<!-- </page> x]]>"
        ): "<!-- </page> x",
        SAMPLE_PAGE_XML.replace(
            "Text.", "a<!-- <page></page> <![CDATA[ -->b<?note </page> ?>"
        ): "ab",
        f"<?xml version='1.0'?><!-- before -->{SAMPLE_PAGE_XML}<!-- <page> after -->": "Text.",
        SAMPLE_PAGE_XML.replace("</page>", "</page >"): "Text.",
        SAMPLE_PAGE_XML.replace("Text.", "\ufffe"): None,
        SAMPLE_PAGE_XML.replace("Text.", "]]>"): None,
        SAMPLE_PAGE_XML + SAMPLE_PAGE_XML: None,
        SAMPLE_PAGE_XML + "junk": None,
        SAMPLE_PAGE_XML + "<![CDATA[]]>": None,
    }
    data_dir = write_tables(
        tmp_path, page_dump=[(i, "enwiki", xml) for i, xml in enumerate(text_by_xml)]
    )
    expected = [(text,) for text in text_by_xml.values() if text]
    assert_same_rows(
        parse_page_records(spark, text_by_xml)
        .filter("is_valid")
        .select("revision.text"),
        expected,
    )
    assert_same_rows(queries.import_articles(spark, data_dir).select("text"), expected)
    assert_same_rows(
        queries.page_dump_report(spark, data_dir),
        [("enwiki", "article", 5, 1), ("enwiki", "bad", 5, 0)],
    )


def test_duplicate_json_keys_keep_last_value(spark):
    link = '{"title":"Old","badges":[],"badges":[],"title":"New"}'
    line = (
        '{"id":"Q0","id":"Q1","sitelinks":{"itwiki":{"title":"Uno"},"enwiki":'
        + link
        + ',"itwiki":null}},'
    )
    entities_df = dumps.parse_valid_entities(
        create_df(spark, [(line,)], "raw_line string")
    )
    assert_same_rows(
        sitelinks_to_long(entities_df),
        [("Q1", "enwiki", "New"), ("Q1", "itwiki", None)],
    )


def test_fuzzed_entities_match_strict_json_parser(spark):
    def parse_strict(line):
        try:
            entity = json.loads(line.removesuffix(","))
            return [
                (line, entity["id"], site, (link or {}).get("title"))
                for site, link in entity["sitelinks"].items()
            ]
        except (ValueError, KeyError, TypeError):
            return []

    line = '{"id":"Q1","claims":[1.5,true,{"id":"Q2"}],"sitelinks":{"enwiki":{"title":"\\u00e9\\""},"itwiki":null}},'
    lines = generate_mutations(
        line, [*"{}[],:\"'\\ \t0x\x01", "//", "\U0001f3b2"], 20_000
    )
    entities_df = dumps.parse_valid_entities(
        create_df(spark, zip(lines, lines, strict=True), "line string, raw_line string")
    )
    assert set(collect_rows(sitelinks_to_long(entities_df))) == {
        link for line in lines for link in parse_strict(line)
    }


def test_malformed_page_records_are_marked_invalid(spark):
    malformed_records = [
        "",
        "plain text",
        SAMPLE_PAGE_XML[:-4],
        SAMPLE_PAGE_XML + "junk",
        SAMPLE_PAGE_XML + SAMPLE_PAGE_XML,
        SAMPLE_PAGE_XML.replace("page>", "item>"),
        SAMPLE_PAGE_XML.replace("</revision>", ""),
        SAMPLE_PAGE_XML.replace("<contributor>", "<contributor>a & b"),
        SAMPLE_PAGE_XML.replace("Text.", "&nbsp;"),
        SAMPLE_PAGE_XML.replace("<id>1</id>", "", 1),
        page_xml("1.0", "Title"),
        page_xml(1, "Title", ns="main"),
        '<!DOCTYPE page [<!ENTITY outside SYSTEM "file:///made-up">]>'
        + SAMPLE_PAGE_XML.replace("Text.", "&outside;"),
    ]
    assert collect_rows(
        parse_page_records(spark, malformed_records).select("is_valid")
    ) == [(False,)] * len(malformed_records)


def test_fields_are_typed_decoded_once_and_null_when_empty_or_unparseable(spark):
    records = [
        page_xml(1, "T1", " &amp; \r\n\U0001f3b2"),
        page_xml(2, " 2024 ", " ", ns=-1, redirect='a "b"'),
        page_xml(3, "", "", redirect="", revision_id="x").replace(
            "2024-03-01", "yesterday"
        ),
        "<page><ns>0</ns><id>4</id><revision><contributor><id>77</id></contributor></revision></page>\n",
        "<page><ns>0</ns><id>5</id></page>",
    ]
    timestamp = datetime(2024, 3, 1, 10, tzinfo=UTC)
    assert collect_rows(
        catalogue_pages(
            parse_page_records(spark, records)
            .filter("is_valid")
            .drop("page_xml", "is_valid")
        )
    ) == [
        (1, 0, "T1", False, None, 1, timestamp, 10),
        (2, -1, " 2024 ", True, 'a "b"', 1, timestamp, 1),
        (3, 0, None, True, None, None, None, 0),
        (4, 0, None, False, None, None, None, 0),
        (5, 0, None, False, None, None, None, 0),
    ]


def test_missing_page_tag_does_not_drop_adjacent_records(spark, tmp_path):
    records = [page_xml(page_id, "Title") for page_id in range(7)]
    records[1] = records[1].removesuffix("</page>")
    records[3] = records[3].removeprefix("<page>")
    records[6] = records[6].removesuffix("</page>")
    pages_df = dumps.read_page_dump(
        spark, write_page_dump(tmp_path / "dump.xml.bz2", records)
    )
    assert_same_rows(pages_df.select("page_id"), [(0,), (2,), (4,), (5,)])


def test_compressed_dump_file_is_read_in_multiple_partitions(spark, settings, tmp_path):
    rng = random.Random(1)
    pages = [
        (page_id, rng.randbytes(rng.randint(1, 400)).hex()) for page_id in range(3000)
    ]
    path = write_page_dump(
        tmp_path / "dump.xml.bz2",
        [page_xml(page_id, "Title", text) for page_id, text in pages],
    )
    settings({"spark.sql.files.maxPartitionBytes": "50k"})
    pages_df = dumps.read_page_dump(spark, path).select("page_id", "revision.text")
    assert pages_df.rdd.getNumPartitions() > 10
    assert_same_rows(pages_df, pages)


def test_entities_are_numbered_in_file_order_across_splits(spark, settings, tmp_path):
    for filename, entity_numbers in {
        "a.json": range(300),
        "b.json": range(300, 2000),
    }.items():
        (tmp_path / filename).write_text(
            "".join(f'{{"id":"Q{number}"}},\n' for number in entity_numbers)
        )
    settings({"spark.sql.files.maxPartitionBytes": "3k"})
    numbered_df = dumps.read_numbered_entities(spark, str(tmp_path))
    assert collect_rows(numbered_df.orderBy("line_no").select("entity_id")) == [
        (f"Q{number}",) for number in range(2000)
    ]


def test_parallel_compression_writes_one_splittable_file_per_site(
    spark, settings, output
):
    rng = random.Random(1)
    texts = [rng.randbytes(rng.randint(1, 400)).hex() for _ in range(1000)]
    records = [
        (n, "small" if n < 3 else "large", page_xml(n, "Title", text))
        for n, text in enumerate(texts)
    ]
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 30,
            "spark.sql.files.maxPartitionBytes": "10k",
        }
    )
    dumps.write_page_dumps(create_df(spark, records, schemas.PAGE_RECORDS), output)

    partition_dirs = list_site_partitions(spark, output)
    for site, page_ids in {"small": range(3), "large": range(3, 1000)}.items():
        (file,) = Path(partition_dirs[site]).glob("[!.]*")
        document = ElementTree.fromstring(bz2.decompress(file.read_bytes()))
        assert [int(page.findtext("id")) for page in document] == list(page_ids)
    pages_df = dumps.read_page_dump(spark, partition_dirs["large"]).select(
        "page_id", "revision.text"
    )
    assert pages_df.rdd.getNumPartitions() > 10
    assert_same_rows(pages_df, list(enumerate(texts))[3:])


def test_page_and_entity_dumps_use_small_bzip2_blocks_and_round_trip_across_splits(
    spark, settings, output
):
    rng = random.Random(1)
    texts = list(
        enumerate(rng.randbytes(rng.randint(1, 800)).hex() for _ in range(3000))
    )
    pages_df = create_df(
        spark,
        [(n, "enwiki", page_xml(n, "Title", text)) for n, text in texts],
        schemas.PAGE_RECORDS,
    )
    lines_df = create_df(
        spark,
        [(n, json.dumps({"id": text})) for n, text in texts] + [(-1, None)],
        schemas.NUMBERED_LINES,
    )
    dumps.write_page_dumps(pages_df, f"{output}/pages")
    dumps.write_entity_dump(lines_df, f"{output}/entities")
    assert {file.read_bytes()[:4] for file in Path(output).rglob("*.bz2")} == {b"BZh1"}

    settings({"spark.sql.files.maxPartitionBytes": "37k"})
    assert_same_rows(
        dumps.read_page_dump(spark, f"{output}/pages").select(
            "page_id", "revision.text"
        ),
        texts,
    )
    entities_df = dumps.read_entity_dump(spark, f"{output}/entities")
    assert_same_rows(entities_df.select("entity_id"), [(text,) for _, text in texts])


def test_entity_lines_are_classified_by_first_matching_status(spark):
    links = '"sitelinks":{"enwiki":null,"itwiki":{"site":"itwiki"}}'
    entity = '{"id":"Q1",' + links + "}"
    lines_by_status = {
        "frame": ["", ",", "[", "]", "],"],
        "malformed": [
            " ",
            "null",
            "5",
            entity[:-1],
            entity + ",,",
            entity + "}",
            entity + "," + entity,
            f"[{entity}]",
        ],
        "no_id": ["{}", '{"id":null,' + links + "}", '{"claims":{"id":"Q2"}}'],
        "no_sitelinks": [
            '{"id":"Q1"}',
            '{"id":"Q1","sitelinks":[]}',
            '{"id":"Q1","sitelinks":"{}"}',
        ],
        "too_few_sites": [
            '{"id":"Q1","sitelinks":{}}',
            entity.replace("enwiki", "jawiki"),
        ],
        "kept": [entity, entity + ",", f" {entity} "],
    }
    cases = [
        (line, status) for status, lines in lines_by_status.items() for line in lines
    ]
    lines = create_df(spark, [(line,) for line, _ in cases], "raw_line string")
    assert (
        collect_rows(
            dumps.parse_entities(lines).select("raw_line", classify_entity_status())
        )
        == cases
    )


def test_rejected_records_are_quarantined_unchanged(spark, tmp_path):
    records = [(0, "enwiki", SAMPLE_PAGE_XML), (1, "enwiki", "<page>a & b</page>")]
    imports.validate_page_records(
        create_df(spark, records, schemas.PAGE_RECORDS), f"{tmp_path}/pages"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/pages")) == records[1:]

    lines = enumerate(["[", '{"id":"Q1"},', '{"id":', "{},"])
    imports.validate_entity_lines(
        create_df(spark, lines, schemas.NUMBERED_LINES), f"{tmp_path}/lines"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/lines"),
        [(2, '{"id":', "malformed"), (3, "{},", "no_id")],
    )


def test_import_writes_snappy_parquet_and_fails_if_output_exists(
    spark, tmp_path, output
):
    dump_path = write_page_dump(tmp_path / "dump.xml.bz2", [SAMPLE_PAGE_XML])
    imports.import_articles(spark, {"enwiki": dump_path, "itwiki": dump_path}, output)
    assert {file.parent.name for file in Path(output).glob("*/*.snappy.parquet")} == {
        "origin=enwiki",
        "origin=itwiki",
    }
    with pytest.raises(AnalysisException, match="already exists"):
        imports.import_articles(spark, {"enwiki": dump_path}, output)
