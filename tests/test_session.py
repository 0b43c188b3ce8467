from dataclasses import dataclass
from types import SimpleNamespace

import pytest

from battedball import session


@dataclass
class FakeContext:
    """Fake SparkContext with a configurable master and checkpoint directory."""

    master: str
    folder: str | None = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, parent_dir):
        self.folder = f"{parent_dir}/application"


def resolve_shared_folder(context, checkpoint_dir=None):
    conf = {"spark.checkpoint.dir": checkpoint_dir}
    return session.shared_folder(SimpleNamespace(sparkContext=context, conf=conf))


def test_cluster_requires_checkpoint_dir_config():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_folder(FakeContext("yarn"))


@pytest.mark.parametrize(
    "current", [None, "file:/tmp/other", "hdfs:///scratch/application"]
)
def test_shared_folder_uses_configured_checkpoint_dir(current):
    folder = resolve_shared_folder(FakeContext("yarn", current), "hdfs:///scratch")
    assert folder == "hdfs:///scratch/application"


def test_local_session_reuses_temp_folder():
    context = FakeContext("local[2]")
    assert resolve_shared_folder(context) == resolve_shared_folder(context)


def test_materialize_collects_only_small_results_to_driver(spark):
    large_df = session.materialize(spark.range(session.MAX_LOCAL_ROWS + 5))

    assert session.materialize(spark.range(3)).isLocal()
    assert not large_df.isLocal()
    assert large_df.count() == session.MAX_LOCAL_ROWS + 5


def test_skips_repartition_when_input_has_enough_partitions(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert session.repartition_small_input(df, "id") is df


def test_parallel_map_inherits_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_group_ids = session.parallel_map(
            spark, context.getLocalProperty, ["spark.jobGroup.id"] * 2
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["nightly"] * 2
