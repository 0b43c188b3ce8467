import random
from datetime import date, datetime

import pytest

from battedball.plans import stored_balls
from battedball.sources.catalog import LATEST, Catalog
from battedball.sources.exchange import read_csv, write_csv
from tests.builders import (
    SNAPSHOT_DATE,
    make_balls_df,
    make_html,
    make_page,
    make_pages_df,
    collect_sorted_rows,
    collect_sorted_values,
)

EARLIER_DATE = date(2024, 10, 2)


def test_catalog_falls_back_to_newest_date_when_latest_is_missing(folder, tmp_path):
    catalog = Catalog(folder)
    with pytest.raises(FileNotFoundError):
        catalog.get()

    catalog.publish(SNAPSHOT_DATE, {"name": "new"})
    catalog.publish(EARLIER_DATE, {"name": "backfilled"})
    assert catalog.find(LATEST)["name"] == "new"

    (tmp_path / "latest.json").unlink()
    assert catalog.get() == {"name": "new", "date": "2025-10-01"}


def test_read_newest_skips_incomplete_report(spark, workspace):
    workspace.reports.write("sizes", spark.range(1), date(2023, 1, 1))
    workspace.reports.write_json("sizes", spark.range(2), EARLIER_DATE)
    (workspace.reports.root / "sizes" / f"{SNAPSHOT_DATE}.csv").make_folder()
    assert collect_sorted_values(workspace.reports.read_newest("sizes"), "id") == [0, 1]


def test_read_csv_infers_schema(spark, folder):
    csv_path = write_csv(
        spark.range(2).selectExpr("id / 2 AS x", "'a' AS y"), folder, "table"
    )
    assert read_csv(csv_path).dtypes == [("x", "double"), ("y", "string")]


def test_export_round_trips_and_overwrites_only_previous_export(spark, folder):
    # Synthetic strings that deliberately exercise CSV edge cases.
    tokens = [
        *"\",\n\r\\ \t#'é⚾\0\xa0",
        "\r\n",
        "NaN",
        "null",
        "--",
        "\N{BYTE ORDER MARK}",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2000)]
    texts += [*tokens, '""', "long\n" * 100_000, "", None]
    raw_df = make_balls_df(spark, *({"rk": text, "notes": text} for text in texts))
    (folder / "other.json").write_json({})

    stored_balls.export_csv(raw_df, folder)
    actual_df = stored_balls.read_export(stored_balls.export_csv(raw_df, folder))

    expected_rows = [
        (ball_id, text or None, text or None) for ball_id, text in enumerate(texts, 1)
    ]
    assert collect_sorted_rows(actual_df, "ball_id", "rk", "notes") == expected_rows
    assert folder.children() == ["other.json", "plays.csv"]


@pytest.mark.parametrize("path", ["plays.csv", "plays.csv/notes.txt"])
def test_export_does_not_overwrite_unrelated_file(spark, folder, path):
    (folder / path).write_json({"keep": True})
    with pytest.raises(FileExistsError):
        stored_balls.export_csv(make_balls_df(spark, {}), folder)
    assert (folder / path).read_json() == {"keep": True}


def test_snapshot_includes_rows_landed_by_end_of_day(spark, workspace):
    raw_df = make_balls_df(
        spark,
        {
            "season": 2022,
            "landed_at": datetime(2024, 10, 2, 23, 59, 59),
            "result": "Single",
        },
        {"season": 2024, "landed_at": datetime(2024, 10, 3)},
    )
    for snapshot_date in (EARLIER_DATE, SNAPSHOT_DATE, SNAPSHOT_DATE):
        stored_balls.publish_snapshot(raw_df, snapshot_date, workspace)

    assert collect_sorted_rows(stored_balls.snapshot_inventory(workspace)) == [
        ("processed", "2024-10-02", 2022, "2022-2024", 1, 1, 1),
        ("raw", "2024-10-02", 2022, "2022-2024", 1, 1, 1),
        ("raw", "2025-10-01", 2024, "2023-2025", 1, 2, 2),
        ("raw", "latest", 2024, "2023-2025", 1, 2, 2),
    ]


def test_merge_overwrites_only_refetched_seasons(spark, workspace):
    stored_df = make_balls_df(
        spark, *({"season": season} for season in (2023, 2024, 2025, 2025))
    )
    single_row_html = make_html([["Single", "70", "40"]])
    pages_df = make_pages_df(
        spark,
        make_page(7, single_row_html),
        make_page(8, single_row_html, season=2024, status=503),
        make_page(9, single_row_html, day=EARLIER_DATE, season=2023),
    )
    for _ in range(2):
        stored_balls.init_merged_table(stored_df, workspace)
        stored_balls.merge_latest_fetch(pages_df, workspace)

    merged_df = stored_balls.read_merged_table(workspace)
    assert collect_sorted_rows(merged_df, "season", "origin", "source_id") == [
        (2023, "stored", 1),
        (2024, "stored", 2),
        (2025, "page", 7),
    ]
