"""Tests for CSV parsing. The input files are synthetic, and some are intentionally malformed."""

import csv
import io
import random
from datetime import datetime

from battedball.sources import csv_files
from tests.builders import make_csv_file, collect_sorted_rows, table


def parse_csv_records(spark, *contents):
    files = [make_csv_file(file_id, text) for file_id, text in enumerate(contents, 1)]
    return csv_files.read_records(table(spark, "csv_files", files))


def test_each_file_is_parsed_with_its_own_header(spark):
    records_df = parse_csv_records(
        spark,
        "\N{BYTE ORDER MARK}Result,Bat Speed,Season\r\nSingle, 70 ,2025\r\n",
        '\n\nWind,"Bat\xa0Speed",Result,Result\n\n9,71,Double,ignored',
        "Result\n",
        "",
        None,
    )
    assert collect_sorted_rows(
        records_df, "file_id", "row_no", "result", "bat_speed", "season"
    ) == [
        (1, 1, "Single", " 70 ", 2025),
        (2, 1, "Double", "71", None),
    ]


def test_short_records_are_padded_and_long_records_are_flagged_malformed(spark):
    records_df = parse_csv_records(
        spark, "Season,Result,Team\n2025,Single\n2025,a,b,c\n 2025,Out,\n"
    )
    assert collect_sorted_rows(
        records_df, "row_no", "malformed", "season", "result", "team"
    ) == [
        (1, False, 2025, "Single", None),
        (2, True, None, None, None),
        (3, False, None, "Out", None),
    ]


def test_quoted_and_unquoted_missing_value_markers_parse_as_null(spark):
    records_df = parse_csv_records(
        spark, 'Result\nNA\n"n/a"\n""\n<NA>\nna\n NA\n--\n"""NA"""\n'
    )
    assert [
        result for _, result in collect_sorted_rows(records_df, "row_no", "result")
    ] == [
        *[None] * 4,
        "na",
        " NA",
        "--",
        '"NA"',
    ]


def test_round_trips_stdlib_csv_writer_output(spark):
    rng = random.Random(3)
    tokens = ['"', ",", "\n", "\r\n", "\r", " ", "\\", "é", "⚾", "x"]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(2))
        for _ in range(500)
    ]
    rows.append(('long "quoted", text\n' * 50_000, "end"))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("Player", "Notes"), *rows])

    parsed_rows = collect_sorted_rows(
        parse_csv_records(spark, buffer.getvalue()), "row_no", "player", "notes"
    )
    assert [row[1:] for row in parsed_rows] == rows


def test_quote_in_unquoted_field_does_not_merge_records(spark):
    records_df = parse_csv_records(spark, 'Notes\n6" wide\nnext\n7" wide\n')
    assert collect_sorted_rows(records_df, "row_no", "notes") == [
        (1, '6" wide'),
        (2, "next"),
        (3, '7" wide'),
    ]


def test_column_with_any_non_numeric_value_is_inferred_as_string(spark):
    text = "Rk.,Bat Speed,Arm Angle,PX (ft),xwOBA\n1,70,40,--,1\n +2 ,7e1,,1,1e999\n"
    inferred_df = csv_files.infer_types(parse_csv_records(spark, text))
    types = dict(collect_sorted_rows(inferred_df, "column_name", "inferred_type"))

    assert [
        types[name] for name in ("rk", "bat_speed", "arm_angle", "px", "xwoba", "notes")
    ] == [
        "bigint",
        "double",
        "double",
        "string",
        "string",
        "double",
    ]


def test_export_date_comes_from_name_with_file_time_fallback(spark):
    files = [
        make_csv_file(1, "", "plays_2025-09-01.csv", datetime(2025, 12, 1)),
        make_csv_file(2, None, "plays_2025-02-30.csv", datetime(2025, 9, 2)),
        make_csv_file(3, "", "plays_2025-02-30.csv", datetime(2025, 9, 3)),
        make_csv_file(4, "", "plays_2023-2025_2025-09-03.csv", datetime(2025, 9, 4)),
        make_csv_file(5, "", "Plays_2026-01-01.csv"),
        make_csv_file(6, "", "plays_2026-01-01.csv.tmp"),
    ]
    assert collect_sorted_rows(
        csv_files.rank_exports(table(spark, "csv_files", files))
    ) == [
        ("plays_2023-2025_2025-09-03.csv", datetime(2025, 9, 3), "name", 1, True),
        ("plays_2025-02-30.csv", datetime(2025, 9, 3), "file_time", 2, False),
        ("plays_2025-09-01.csv", datetime(2025, 9, 1), "name", 1, False),
    ]


def test_reads_single_file_and_directory_exports(folder, tmp_path):
    exports_dir = tmp_path / "raw exports"
    (exports_dir / "plays_b.csv").mkdir(parents=True)
    (exports_dir / "plays_a 1.csv").write_bytes(b"Result\nSingle\xff\n")
    (exports_dir / "plays_b.csv" / "part-0.csv").write_text("Result\nDouble\n")

    records_df = csv_files.read_records(
        csv_files.read_csv_folder(folder / exports_dir.name)
    )
    assert collect_sorted_rows(records_df, "export_name", "result") == [
        ("plays_a 1.csv", "Single\N{REPLACEMENT CHARACTER}"),
        ("plays_b.csv", "Double"),
    ]
