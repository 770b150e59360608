from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, lit, struct

from sectionminer import runtime


def make_session_stub(
    master: str, checkpoint_dir: str | None
) -> tuple[SimpleNamespace, list[str]]:
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_session_stub("yarn", "hdfs:///shared/")
    assert runtime.make_unique_path(session, "job").startswith(
        "hdfs:///shared/sectionminer/job-"
    )
    assert recorded_dirs == ["hdfs:///shared/"]


def test_only_local_session_falls_back_to_temp_dir():
    session, recorded_dirs = make_session_stub("local[2]", None)
    assert [runtime.get_shared_folder(session)] == recorded_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_session_stub("yarn", None)[0])


@pytest.mark.parametrize(("text_length", "is_broadcast"), [(10, True), (1000, False)])
def test_broadcast_depends_on_measured_size(
    spark, without_broadcasts, monkeypatch, capsys, text_length, is_broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_LIMIT_BYTES", 5000)
    lookup_df = spark.range(10).withColumn(
        "nested", array(struct(lit("x" * text_length).alias("text")))
    )
    spark.range(100).join(runtime.broadcast_if_small(lookup_df), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_unique_ids_are_stable_without_source_data_or_executor_cache(spark, tmp_path):
    source_path = tmp_path / "lines.txt"
    source_path.write_text("a\nb\nc\n")
    get_persistent_rdds = spark.sparkContext._jsc.getPersistentRDDs
    rdd_ids_before = set(get_persistent_rdds())
    with_ids_df = runtime.with_unique_ids(
        spark.read.text(str(source_path)).repartition(3), "number"
    )
    first_read = with_ids_df.collect()

    source_path.write_text("")
    assert with_ids_df.collect() == first_read
    assert len({row.number for row in first_read}) == 3
    assert set(get_persistent_rdds()) <= rdd_ids_before


def test_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        runtime.ensure_min_partitions(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == parallelism
    )
    partitioned_df = spark.range(0, 100, numPartitions=parallelism + 1)
    assert runtime.ensure_min_partitions(partitioned_df) is partitioned_df
