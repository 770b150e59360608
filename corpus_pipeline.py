"""Turn raw documents into token ids for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the input table directory. All but the last preserve the
input schema. Each stage's output is materialized as Parquet in the shared directory, so losing an executor recomputes
at most part of one stage. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from sectionminer.llm.bpe import encode_and_verify
from sectionminer.llm.decontamination import drop_contaminated
from sectionminer.llm.languages import filter_known_languages, build_language_profiles
from sectionminer.llm.near_duplicates import drop_near_duplicates
from sectionminer.llm.queries import load, load_tokenizer
from sectionminer.llm.secret_scan import redact_secrets
from sectionminer.runtime import make_unique_path
from sectionminer.sources.tables import materialize_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build language profiles from labelled documents; drop texts that are null, have no letters or match no profile.

    A document's own label is not used to filter it, and may be null.
    """
    return filter_known_languages(docs, build_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No documents are dropped, and those without secrets are unchanged."""
    return redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the columns ``ids``, ``n_tokens`` and ``round_trips`` (whether decoding reproduces the text).

    Null text has no tokens. Existing columns with these names are overwritten.
    """
    return encode_and_verify(docs, load_tokenizer()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = load(spark, sf_dir)
    output_dir = make_unique_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
