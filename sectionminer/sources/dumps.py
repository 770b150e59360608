"""Readers and writers for XML page dumps and the JSON entity dump, uncompressed or bz2."""

import bz2
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    explode,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)

from sectionminer.functions.records import (
    prevent_pushdown,
    has_undetected_xml_error,
    is_single_element,
    parse_entity,
    parse_page,
    parse_utc_time,
    escape_literal_tags,
    strip_trailing_comma,
)
from sectionminer.runtime import (
    checkpoint,
    apply_default_settings,
    ensure_min_partitions,
    with_unique_ids,
)
from sectionminer.sources.files import add_part_suffix, rename_single_part_file
from sectionminer.sources.tables import create_writer, list_site_partitions
from sectionminer.sources.text import read_lines

ROOT_TAG = "mediawiki"
PAGE_TAG = "page"
DUMP_FILE = "pages.xml.bz2"

# Spark's text writer appends a separator to every row. To keep the output valid bz2, each compressed row ends with an
# empty stream minus its last byte, and that byte is used as the separator.
_EMPTY_STREAM = bz2.compress(b"")

# bz2 block size, in units of 100 kB. The smallest size fits in the CPU cache, so it is much faster to compress and
# read than the default 900 kB, at the cost of a larger file.
_BZ2_BLOCK_SIZE = 1

# Entity dump lines that hold no data: blank lines and the brackets of the enclosing JSON array.
JSON_FRAMING_LINES = ("", "[", "]")


def read_page_chunks(
    spark: SparkSession, path: str, row_tag: str = PAGE_TAG
) -> DataFrame:
    """Read dump files split on the page end tag, with the text of each chunk in ``value``.

    Spark's XML source reads each file in a single task. Reading as text with the end tag as the line separator lets
    many tasks share even one bz2 file. Page text is escaped in a dump, so the tag cannot occur inside it.
    """
    return spark.read.text(path, lineSep=f"</{row_tag}>")


def split_page_records(chunks: DataFrame, row_tag: str = PAGE_TAG) -> DataFrame:
    """Explode each ``value`` chunk (the text between two end tags) into ``page_xml`` records.

    Text before the first start tag is the dump header and is dropped. A chunk holds several records if one is missing
    its end tag; splitting on every start tag keeps that record from corrupting the others.
    """
    chunk = escape_literal_tags(col("value"), row_tag)
    fragments = split(concat(chunk, lit(f"</{row_tag}>")), rf"<{row_tag}(?=[\s>])")
    return (
        chunks.select("*", posexplode(fragments).alias("piece_no", "piece"))
        .filter(col("piece_no") > 0)
        .withColumn("page_xml", concat(lit(f"<{row_tag}"), "piece"))
        .drop("value", "piece_no", "piece")
    )


def parse_pages(records: DataFrame, row_tag: str = PAGE_TAG) -> DataFrame:
    """Parse ``page_xml`` into typed columns. Missing, empty or unparseable fields become null.

    ``is_valid`` is true for a well-formed page with an integer namespace and id. Assumes one revision per page, as in
    dumps of current pages.
    """
    xml, page = col("page_xml"), col("page")
    page_id = page["id"].try_cast("bigint")
    namespace = page["ns"].try_cast("bigint")
    revision = page["revision"]
    is_well_formed = (
        page["unreadable"].isNull()
        & is_single_element(xml, row_tag)
        & ~has_undetected_xml_error(xml)
    )
    empty_string = lit("")
    return records.select("*", prevent_pushdown(parse_page(xml)).alias("page")).select(
        *records.columns,
        (is_well_formed & page_id.isNotNull() & namespace.isNotNull()).alias(
            "is_valid"
        ),
        page_id.alias("page_id"),
        namespace.alias("ns"),
        nullif(page["title"], empty_string).alias("title"),
        page["redirect"].isNotNull().alias("is_redirect"),
        nullif(page["redirect"]["_title"], empty_string).alias("redirect_title"),
        struct(
            revision["id"].try_cast("bigint").alias("revision_id"),
            parse_utc_time(revision["timestamp"]).alias("edited_at"),
            nullif(revision["text"], empty_string).alias("text"),
        ).alias("revision"),
    )


def parse_valid_pages(records: DataFrame, row_tag: str = PAGE_TAG) -> DataFrame:
    """Parse ``page_xml`` and keep only valid pages, passing the other input columns through."""
    return parse_pages(records, row_tag).filter("is_valid").drop("is_valid", "page_xml")


def read_page_dump(
    spark: SparkSession, path: str, row_tag: str = PAGE_TAG
) -> DataFrame:
    """Read all valid pages from a dump, including redirects and non-article namespaces."""
    return parse_valid_pages(
        split_page_records(read_page_chunks(spark, path, row_tag), row_tag), row_tag
    )


def write_page_dumps(records: DataFrame, path: str) -> None:
    """Write ``page_xml`` records as one bz2 dump file per site, ``<path>/origin=<site>/pages.xml.bz2``.

    Each task compresses its records into bz2 streams, so only compressed data is shuffled. Each site's streams are
    concatenated into a splittable multistream file. Input already sorted by ``record_no`` keeps its order. A record
    that is not a single page element is escaped, so that no part of it can be parsed as a page.
    """
    xml = col("page_xml")
    normalized_xml = regexp_replace(
        escape_literal_tags(xml, PAGE_TAG), rf"</{PAGE_TAG}\s+>", f"</{PAGE_TAG}>"
    )
    escaped_xml = replace(xml, lit("<"), lit("&lt;"))
    record = when(is_single_element(xml, PAGE_TAG), normalized_xml).otherwise(
        escaped_xml
    )
    pages = records.filter(xml.isNotNull()).select(
        "origin", "record_no", record.cast("binary").alias("line")
    )
    streams = pages.mapInArrow(
        _compress_by_site, "origin string, record_no bigint, stream binary"
    )

    header, footer = (
        lit(_compress_bz2_stream([tag.encode()]))
        for tag in (f"<{ROOT_TAG}>", f"</{ROOT_TAG}>")
    )
    root_tags = explode(create_map(lit(-1), header, lit(1), footer)).alias(
        "place", "stream"
    )
    root_tag_streams = records.select("origin").distinct().select("origin", root_tags)
    all_streams = streams.withColumn("place", lit(0)).unionByName(
        root_tag_streams, allowMissingColumns=True
    )
    sorted_streams = all_streams.repartition("origin").sortWithinPartitions(
        "origin", "place", "record_no"
    )
    writer = create_writer(
        sorted_streams.select("origin", col("stream").cast("string"))
    ).option("maxRecordsPerFile", 0)
    writer.partitionBy("origin").text(
        path, compression="none", lineSep=_EMPTY_STREAM[-1:].decode()
    )
    for partition_path in list_site_partitions(records.sparkSession, path).values():
        rename_single_part_file(records.sparkSession, partition_path, DUMP_FILE)


def _compress_bz2_stream(lines: Sequence[bytes]) -> bytes:
    return bz2.compress(b"\n".join([*lines, b""]), _BZ2_BLOCK_SIZE) + _EMPTY_STREAM[:-1]


def _compress_by_site(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for site in batch["origin"].unique():
            site_batch = batch.filter(pc.equal(batch["origin"], site)).sort_by(
                "record_no"
            )
            yield site_batch[:1].drop_columns("line").append_column(
                "stream",
                pa.array([_compress_bz2_stream(site_batch["line"].to_pylist())]),
            )


def parse_entities(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into ``entity_id``, ``sitelinks`` and ``defect``, which is null for a valid entity.

    ``defect`` is one of ``frame`` (a bracket or blank line), ``malformed`` (not one complete JSON object) or ``no_id``.
    If an object has duplicate keys, the last value is used.
    """
    apply_default_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    line, entity = col("raw_line"), col("entity")
    failure_reason = when(
        strip_trailing_comma(line).isin(*JSON_FRAMING_LINES), "frame"
    ).otherwise("malformed")
    return lines.select(
        "*", prevent_pushdown(parse_entity(line)).alias("entity")
    ).select(
        *lines.columns,
        when(entity.isNull(), failure_reason)
        .when(entity["id"].isNull(), "no_id")
        .alias("defect"),
        entity["id"].alias("entity_id"),
        entity["sitelinks"].alias("sitelinks"),
    )


def parse_valid_entities(lines: DataFrame) -> DataFrame:
    """Return ``entity_id`` and ``sitelinks`` for valid entity lines, passing the other input columns through."""
    return (
        parse_entities(lines)
        .filter(col("entity_id").isNotNull())
        .drop("defect", "raw_line")
    )


def read_entity_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read all entities from a dump, a JSON array with one entity per line. Other lines are skipped."""
    return parse_valid_entities(read_lines(spark, path))


def read_numbered_entities(spark: SparkSession, path: str) -> DataFrame:
    """Like ``read_entity_dump``, adding an increasing, non-consecutive ``line_no`` across files in name order."""
    position = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    entities = checkpoint(
        parse_valid_entities(read_lines(spark, path).withColumn("place", position))
    )
    return with_unique_ids(entities.orderBy("place"), "line_no").drop("place")


def write_entity_dump(lines: DataFrame, path: str) -> None:
    """Write each ``raw_line`` to a bz2 text dump."""
    binary_lines = ensure_min_partitions(lines).select(
        coalesce("raw_line", lit("")).cast("binary").alias("line")
    )
    streams = binary_lines.mapInArrow(_compress_lines, "stream binary").select(
        col("stream").cast("string")
    )
    create_writer(streams).text(
        path, compression="none", lineSep=_EMPTY_STREAM[-1:].decode()
    )
    add_part_suffix(lines.sparkSession, path, ".bz2")


def _compress_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {"stream": [_compress_bz2_stream(batch["line"].to_pylist())]}
        )
