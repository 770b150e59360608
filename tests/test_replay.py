from pathlib import Path

from pyspark.sql.functions import col, lit

from sectionminer.sources.dumps import read_page_dump
from sectionminer.streaming.replay import DUMP_FORMAT
from tests.corpus import page_xml

BZ2_BLOCK_MAGIC = b"1AY&SY"


def test_single_partition_batch_is_compressed_in_parallel(spark, output):
    records_df = spark.range(0, 1600, numPartitions=8).select(
        col("id").alias("record_no"),
        lit("enwiki").alias("origin"),
        lit(page_xml(1, "Title")).alias("page_xml"),
    )
    DUMP_FORMAT.land(records_df.filter("record_no < 200"), output)
    (dump_file,) = Path(output).rglob("*.bz2")
    assert dump_file.read_bytes().count(BZ2_BLOCK_MAGIC) >= 8
    assert read_page_dump(spark, output).count() == 200
