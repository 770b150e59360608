"""Cache the output of pipeline steps, so that a restarted job resumes where it stopped."""

import hashlib
import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from sectionminer.sources.files import is_complete, list_names


def run_step(
    spark: SparkSession,
    step_dir: str,
    inputs: object,
    write_fn: Callable[[str], object],
) -> str:
    """Return the path of a step's output under ``step_dir``, calling ``write_fn(path)`` only on a cache miss.

    ``inputs`` is the JSON-serialisable cache key: the paths and settings that the output depends on. Output built from
    other inputs is not reused. Each attempt writes to its own directory and is reused only once Spark has marked it
    complete, so partial output is never read or overwritten.
    """
    inputs_hash = hashlib.sha256(
        json.dumps(inputs, sort_keys=True).encode()
    ).hexdigest()[:12]
    attempt_paths = {
        int(name.rpartition("-")[2]): f"{step_dir}/{name}"
        for name in list_names(spark, step_dir)
        if name.startswith(f"{inputs_hash}-attempt-")
    }
    for path in attempt_paths.values():
        if is_complete(spark, path):
            return path
    path = f"{step_dir}/{inputs_hash}-attempt-{max(attempt_paths, default=0) + 1}"
    write_fn(path)
    return path
