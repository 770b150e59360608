"""Column expressions and helpers shared by the document operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def sanitize_text(name: str = "text") -> Column:
    """Return the column as a string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def row_key() -> Column:
    """Build a composite key that distinguishes rows with duplicate or null ids. It sorts by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("lacks_id"),
        coalesce(doc_id, lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with the caller's columns."""
    return f"working_{uuid.uuid4().hex}"


def apply_text_changes(docs: DataFrame, new_text_col: str) -> DataFrame:
    """Overwrite ``text`` with non-null values of ``new_text_col``, then drop it. Update ``n_chars`` if present."""
    updates = {"text": coalesce(new_text_col, col("text").cast("string"))}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(new_text_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates).drop(new_text_col)
