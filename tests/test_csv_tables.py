from dataclasses import replace
from datetime import timedelta

import pytest

from battedball.models.families import RANDOM_FOREST
from battedball.models.outcome_model import OutcomeModel
from battedball.plans import final
from battedball.plans.csv_tables import (
    InvalidTableError,
    import_processed,
    publish_csv,
    read_published_csv,
)
from battedball.plans.stored_balls import publish_processed
from battedball.plans.train import train_from_table
from battedball.sources.catalog import LATEST
from tests.builders import (
    SNAPSHOT_DATE,
    TINY_BUDGET,
    make_balls_df,
    make_learnable_cells,
    collect_sorted_rows,
    collect_sorted_values,
)

FOREST_SETTINGS = TINY_BUDGET.limit(RANDOM_FOREST.settings({"max_features": None}))
# Synthetic pitch types that a misconfigured CSV writer or reader would alter.
EDGE_CASE_VALUES = [
    "NA",
    " padded ",
    'a "quoted", word',
    "two\r\nlines",
    "Curveball é",
    "null",
]


def test_strings_round_trip_and_rerun_overwrites_only_its_date(
    spark, folder, workspace
):
    later_date = SNAPSHOT_DATE + timedelta(7)
    singles = [{"result": "Single", "pitch_type": t} for t in EDGE_CASE_VALUES]
    for snapshot_date, records in (
        (SNAPSHOT_DATE, singles[:1]),
        (later_date, singles * 2),
        (later_date, singles),
    ):
        entry = publish_csv(make_balls_df(spark, *records), snapshot_date, folder)
    import_processed(folder, workspace)
    lines = collect_sorted_values(
        spark.read.text(entry["processed"]["location"]), "value"
    )
    latest_df = read_published_csv(folder, "processed", LATEST)
    older_df = read_published_csv(folder, "clean", SNAPSHOT_DATE)

    assert collect_sorted_values(latest_df, "pitch_type") == sorted(EDGE_CASE_VALUES)
    assert collect_sorted_values(workspace.processed()[0], "pitch_type") == sorted(
        EDGE_CASE_VALUES
    )
    assert collect_sorted_rows(older_df, "Pitch Type", "Season") == [("NA", 2025)]
    assert (entry["clean"]["name"], entry["clean"]["rows"]) == (
        f"clean_2023-2025_{later_date}",
        6,
    )
    assert f"1{',' * 14}NA,False,False,False,Other,Single,Single" in lines


def test_csv_and_parquet_training_have_same_split_counts(spark, folder, workspace):
    raw_df = make_balls_df(
        spark, *make_learnable_cells(300), *[{"result": "Sac Bunt"}] * 7
    )
    workspace = replace(workspace, min_class_rows=8)
    publish_processed(raw_df, workspace)
    split = workspace.split()
    publish_csv(raw_df, SNAPSHOT_DATE, folder / "csv")
    report_df = train_from_table(folder / "csv", workspace, FOREST_SETTINGS)

    assert collect_sorted_rows(
        report_df.filter("NOT is_rare"), "outcome", "train_rows", "test_rows"
    ) == list(zip(split.labels, split.train_counts, split.test_counts))
    [rare_row] = collect_sorted_rows(report_df.filter("is_rare"))
    assert rare_row == (8, "Sac Bunt", f"processed_{SNAPSHOT_DATE}", 7, True, 0, 0, 0)
    assert collect_sorted_rows(workspace.reports.read_newest("rare_outcomes")) == [
        ("Sac Bunt", 7)
    ]
    assert OutcomeModel.load(workspace.models(final.STAGE).root).labels == list(
        split.labels
    )


def test_import_prefers_latest_then_newest_date_and_accepts_partial_schema(
    tmp_path, folder, workspace
):
    for name in ("processed_2025-10-01", "processed_2024-10-02", "processed_notes"):
        (tmp_path / f"{name}.csv").write_bytes(
            b"px,result\r\n1.5,Out\r\n1.5,Out\r\nbad,Single\r\n"
        )
    assert import_processed(folder, workspace) == "processed_2025-10-01"
    processed_df, key_columns = workspace.processed()
    assert collect_sorted_rows(processed_df, "px", "result") == [
        (1.5, "Out"),
        (1.5, "Out"),
        (None, "Single"),
    ]
    assert processed_df.select(key_columns).distinct().count() == 3

    (tmp_path / "processed_latest.csv").write_text("result\nOut\n")
    assert import_processed(folder, workspace) == "processed_latest"


def test_import_rejects_empty_folder_and_missing_result_column(
    tmp_path, folder, workspace
):
    with pytest.raises(FileNotFoundError):
        import_processed(folder, workspace)
    (tmp_path / "mine.csv").write_text("px\n1\n")
    with pytest.raises(InvalidTableError):
        import_processed(folder / "mine.csv", workspace)
