"""Generated code for transformations over all columns must stay within the JVM's JIT method size limit."""

from battedball.plans import csv_tables
from battedball.sources.exchange import write_counted_csv
from battedball.sources.tables import write_and_read_back
from tests.builders import SNAPSHOT_DATE, make_balls_df, make_learnable_cells

MAX_COMPILED_METHOD_BYTES = 8000


def largest_method(df):
    df.collect()
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def test_publishing_multi_file_table_stays_within_jit_method_limit(
    spark, folder, monkeypatch
):
    records = (
        dict.fromkeys(csv_tables.CLEAN_SOURCE_COLUMNS, "1") | overrides
        for overrides in make_learnable_cells(64)
    )
    num_files = spark.sparkContext.defaultParallelism
    source_df = write_and_read_back(
        make_balls_df(spark, *records).repartition(num_files), folder / "balls"
    )
    written_dfs = []

    def spy_write_csv(df, *args):
        written_dfs.append(df)
        return write_counted_csv(df, *args)

    monkeypatch.setattr(csv_tables, "write_counted_csv", spy_write_csv)
    entry = csv_tables.publish_csv(source_df, SNAPSHOT_DATE, folder / "csv")

    assert entry["processed"]["rows"] == 64
    assert max(map(largest_method, written_dfs)) <= MAX_COMPILED_METHOD_BYTES
    assert {df.rdd.getNumPartitions() for df in written_dfs} == {
        source_df.rdd.getNumPartitions()
    }
