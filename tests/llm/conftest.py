import pandas as pd
import pytest


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use fewer shuffle partitions, as per-partition Python overhead dominates on tiny tables."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="package")
def corpus(data_dir):
    """The test documents left-joined to their labels, indexed by ``doc_id``."""
    docs, labels = (
        pd.read_parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return docs.merge(labels, how="left").set_index("doc_id").sort_index()
