import pytest
from pyspark.sql import functions as F

from battedball.operators import sampling
from battedball.operators.labels import ClassSummary, drop_rare_classes
from battedball.queries import model_inputs
from battedball.sources.tables import create_local_dataframe
from tests.builders import get_physical_plan, collect_sorted_rows, collect_sorted_values


def make_labelled_df(spark, class_sizes):
    labels = [name for name, size in class_sizes.items() for _ in range(size)]
    records = ({"id": row_id, "result": label} for row_id, label in enumerate(labels))
    return create_local_dataframe(spark, records, "id BIGINT, result STRING")


def split(df, **options):
    return sampling.stratified_split(df, ["id"], ClassSummary.of(df), **options)


def count_test_rows_by_class(df):
    return dict(collect_sorted_rows(df.where("is_test").groupBy("result").count()))


def test_labels_are_encoded_in_name_order_and_require_five_rows(spark):
    df = make_labelled_df(
        spark, {"single": 5, "Single": 9, "Sac Bunt": 4, "Out": 6, None: 7}
    )
    class_summary = ClassSummary.of(df)

    assert collect_sorted_rows(class_summary.dictionary()) == [
        ("Out", 6, False, 0),
        ("Sac Bunt", 4, True, None),
        ("Single", 9, False, 1),
        ("single", 5, False, 2),
    ]
    assert collect_sorted_rows(class_summary.rare()) == [("Sac Bunt", 4)]
    assert drop_rare_classes(df).count() == 20
    assert class_summary.features_and_target(df).columns == ["id", "label_code"]


def test_missing_target_column_raises(spark):
    with pytest.raises(ValueError, match="no target column"):
        ClassSummary.of(spark.range(3))


def test_numeric_target_is_used_as_label_code(spark):
    df = spark.range(10).withColumn("result", F.col("id") % 2 + 7)
    assert set(
        collect_sorted_values(ClassSummary.of(df).features_and_target(df), "label_code")
    ) == {7, 8}


def test_balanced_weights_give_each_class_the_same_total(spark):
    df = make_labelled_df(spark, {"a": 5, "b": 25, "rare": 2})
    totals_df = (
        ClassSummary.of(df).with_balanced_weights(df).groupBy("result").sum("weight")
    )
    assert dict(collect_sorted_rows(totals_df)) == pytest.approx({"a": 15, "b": 15})


def test_split_allocates_test_rows_by_largest_remainder(spark):
    class_sizes = {
        "Extra-Base Hit": 6463,
        "Home Run": 6830,
        "Out": 12054,
        "Single": 15078,
    }
    counts = count_test_rows_by_class(split(make_labelled_df(spark, class_sizes)))
    assert counts == {
        "Extra-Base Hit": 1293,
        "Home Run": 1366,
        "Out": 2411,
        "Single": 3015,
    }


def test_remainder_ties_are_broken_by_class_name(spark):
    assert count_test_rows_by_class(
        split(make_labelled_df(spark, {"b": 6, "a": 6, "c": 6}))
    ) == {
        "a": 2,
        "b": 1,
        "c": 1,
    }


def test_quotas_do_not_overflow_on_a_trillion_rows(spark):
    class_sizes = {"a": 700_000_000_001, "b": 300_000_000_003}
    records = [
        {
            "result": name,
            "class_rows": size,
            "is_rare": False,
            "model_rows": sum(class_sizes.values()),
        }
        for name, size in class_sizes.items()
    ]
    schema = "result STRING, class_rows LONG, is_rare BOOLEAN, label_code INT, model_rows LONG"
    quotas_df = sampling.allocate_class_quotas(
        ClassSummary(create_local_dataframe(spark, records, schema), "result")
    )
    assert collect_sorted_rows(quotas_df, "result", "test_rows") == [
        ("a", 140_000_000_000),
        ("b", 60_000_000_001),
    ]


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = make_labelled_df(spark, {"a": 300, "b": 200})
    baseline = collect_sorted_rows(split(df), "id", "is_test")

    assert baseline == collect_sorted_rows(
        split(df.orderBy(F.desc("id")).repartition(7)), "id", "is_test"
    )
    assert baseline != collect_sorted_rows(split(df, seed=7), "id", "is_test")


def test_split_query_has_no_id_bias_or_hash_shuffle(spark, data_dir):
    split_df = model_inputs.stratified_split(spark, data_dir)
    split_pdf = split_df.toPandas().sort_values("ball_id")

    assert "hashpartitioning" not in get_physical_plan(split_df)
    assert split_pdf.is_test.sum() == -(-len(split_pdf) // 5)
    assert split_pdf.is_test.head(len(split_pdf) // 4).mean() == pytest.approx(
        0.2, abs=0.03
    )
    for _, outcome_pdf in split_pdf.groupby("outcome"):
        assert set(outcome_pdf.outcome_rows) == {len(outcome_pdf)}
        assert set(outcome_pdf.outcome_test_rows) == {outcome_pdf.is_test.sum()}


@pytest.mark.parametrize("row_count", [0, 40, 100, 50_000])
def test_sample_matches_full_sort(spark, row_count):
    df = spark.range(row_count)
    sampled_ids = collect_sorted_values(
        sampling.sample(df, ["id"], 100, row_count), "id"
    )

    assert len(set(sampled_ids)) == min(100, row_count)
    assert sampled_ids == collect_sorted_values(
        sampling.sample(df, ["id"], 100, row_count=1), "id"
    )


def test_sample_query_is_representative_of_model_rows(spark, data_dir, processed):
    sample_pdf = model_inputs.sample_rows(spark, data_dir).toPandas()
    balls_pdf = processed.toPandas()

    assert sample_pdf.ball_id.nunique() == 1000
    assert (sample_pdf.ball_id < balls_pdf.ball_id.median()).mean() == pytest.approx(
        0.5, abs=0.06
    )
    for outcome, fraction in sample_pdf.outcome.value_counts(normalize=True).items():
        assert fraction == pytest.approx((balls_pdf.result == outcome).mean(), abs=0.06)
