"""File and directory helpers for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker, which Spark writes once the output is complete."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def fail_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the output path exists, so that a job can fail before doing any work."""
    if exists(spark, path):
        raise FileExistsError(f"The output {path} already exists.")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def describe_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time of every file under a directory or glob, sorted by path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_metadata = []
    for match in file_system.globStatus(hadoop_path) or ():
        statuses = file_system.listFiles(match.getPath(), True)
        while statuses.hasNext():
            status = statuses.next()
            file_metadata.append(
                (
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )
            )
    return sorted(file_metadata)


def rename_single_part_file(spark: SparkSession, directory: str, new_name: str) -> None:
    """Rename the single part file that Spark wrote to the directory."""
    (part_file,) = (
        name for name in list_names(spark, directory) if name.startswith("part-")
    )
    _rename_part_file(spark, directory, part_file, new_name)


def add_part_suffix(spark: SparkSession, directory: str, suffix: str) -> None:
    """Append ``suffix`` to the name of each part file in the directory."""
    for name in list_names(spark, directory):
        if name.startswith("part-"):
            _rename_part_file(spark, directory, name, name + suffix)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small new file and return its fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def _rename_part_file(
    spark: SparkSession, directory: str, old_name: str, new_name: str
) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{directory}/{old_name}")
    if not file_system.rename(
        hadoop_path, _resolve_hadoop_path(spark, f"{directory}/{new_name}")[1]
    ):
        raise OSError(f"{directory}/{old_name} could not be named {new_name}.")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
