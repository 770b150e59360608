"""Queries that apply each corpus operator to its full input table at ``<data_dir>/<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from sectionminer.llm.bpe import encode_and_decode
from sectionminer.llm.bpe_vocabulary import BpeVocabulary
from sectionminer.llm.decontamination import find_leaks
from sectionminer.llm.documents import sanitize_text
from sectionminer.llm.language_model import score_documents
from sectionminer.llm.languages import identify_languages, build_language_profiles
from sectionminer.llm.near_duplicates import near_duplicate_groups
from sectionminer.llm.repeated_spans import remove_repeated_spans
from sectionminer.llm.secret_scan import PATTERN_KINDS, scan_secrets
from sectionminer.llm.sharding import write_shards
from sectionminer.llm.urls import UrlRule, classify_urls
from sectionminer.queries.inputs import resolve_output_folder
from sectionminer.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
N_SHARDS = 40
# Bytes that each document occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def load(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read all columns of the ``documents``, ``pages`` or ``benchmark`` table."""
    return read_table(spark, f"{data_dir}/{table}.parquet")


def load_tokenizer(path: str | None = None) -> BpeVocabulary:
    """Load the tokenizer from ``path``, defaulting to ``TOKENIZER_FILE`` in the ``$TOKENIZER_DIR`` directory."""
    return BpeVocabulary(
        path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: counts and a digest for the pattern-based kinds, plus all spans."""

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(load(spark, data_dir), with_names=True).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_secrets(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return encode_and_decode(load(spark, data_dir), load_tokenizer(tokenizer)).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the terms in its URL."""
    classified_df = classify_urls(load(spark, data_dir, "pages"), URL_RULES)
    terms = array_join(concat("strict_terms", "soft_terms"), ",").alias("terms")
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", terms, "soft_weight"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained with one of five folds ``held_out``."""
    docs = load(spark, data_dir).withColumn("held_out", _in_fold(0, 5))
    profiles = build_language_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return near_duplicate_groups(load(spark, data_dir))


def shard_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents to shuffled shards with equal row counts, and return a manifest of their locations.

    ``grown_shard`` is null because adding a shard reassigns all rows under this sharding strategy (``law``).
    """
    written_df = write_shards(
        load(spark, data_dir), resolve_output_folder(spark, output, "shards"), N_SHARDS
    )
    return written_df.select(
        "doc_id",
        (octet_length(sanitize_text()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear earlier in the corpus from each document, and report how much was removed."""
    return remove_repeated_spans(load(spark, data_dir).select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is ``contaminated``, the matching benchmark items, and the minimum edit distance."""
    return find_leaks(load(spark, data_dir), load(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.distance").alias("least_distance"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained with one of seven folds ``held_out``."""
    return score_documents(load(spark, data_dir), _in_fold(2, 7))


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``. Null ids have no training fold, so they are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold, lit(True)
    )
