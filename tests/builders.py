"""Test data builders and assertion helpers. All players, pages and files are synthetic."""

import math
import random
from datetime import date, datetime
from html import escape

from battedball.domain import DISPLAY_HEADERS
from battedball.models.families import Budget
from battedball.sources.tables import SCHEMAS, create_local_dataframe

SNAPSHOT_DATE = date(2025, 10, 1)
NOON = datetime(2025, 6, 4, 12)
TINY_BUDGET = Budget(forest_trees=4, forest_depth=3, boosted_trees=2, boosted_depth=2)
PAGE_HEADERS = ("Result", "Bat Speed", "Arm Angle")


def table(spark, name, records):
    return create_local_dataframe(spark, records, SCHEMAS[name])


def make_balls_df(spark, *rows):
    """Build one ``balls_in_play`` row per dict, with IDs from 1. Omitted raw columns are null."""
    defaults = {"season": 2025, "landed_at": NOON}
    records = (
        {"ball_id": ball_id, **defaults, **row} for ball_id, row in enumerate(rows, 1)
    )
    return table(spark, "balls_in_play", records)


def make_learnable_cells(count, seed=1):
    """Yield raw records whose result depends only on bat speed; the other features are noise."""
    rng = random.Random(seed)
    for _ in range(count):
        speed = rng.uniform(60, 90)
        yield {
            "result": (
                "Home Run" if speed > 80 else "Single" if speed > 70 else "Field Out"
            ),
            "bat_speed": f"{speed:.2f}",
            "arm_angle": f"{rng.uniform(0, 90):.1f}",
            "pitch_type": rng.choice(["Slider", "Cutter", ""]),
        }


def make_html(rows, headers=PAGE_HEADERS):
    head = "".join(f"<th>{escape(header)}</th>" for header in headers)
    html_rows = ("".join(f"<td>{escape(cell)}</td>" for cell in row) for row in rows)
    body = "".join(f"<tr>{html_row}</tr>" for html_row in html_rows)
    return f'<table id="search_results"><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>'


def make_learnable_html(count, seed=1):
    records = list(make_learnable_cells(count, seed))
    return make_html(
        [row.values() for row in records],
        [DISPLAY_HEADERS[name] for name in records[0]],
    )


def make_page(page_id, html, day=SNAPSHOT_DATE, season=2025, status=200):
    return {
        "page_id": page_id,
        "snapshot_date": day,
        "season": season,
        "page_no": 1,
        "fetched_at": NOON,
        "status": status,
        "html": html,
    }


def make_pages_df(spark, *records):
    return table(spark, "result_pages", records)


def make_csv_file(file_id, text, name="plays_2025-09-01.csv", modified_at=NOON):
    return {
        "file_id": file_id,
        "export_name": name,
        "modified_at": modified_at,
        "csv_text": text,
    }


def make_request(request_id, requested_at=NOON, **inputs):
    return {"request_id": request_id, "requested_at": requested_at, **inputs}


def _row_sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot change the order."""
    exact_values = [
        str(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return exact_values, [
        f"{value:.6f}" if isinstance(value, float) else "" for value in row
    ]


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, with a float tolerance of 1e-9."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_numeric = isinstance(a, float) and b is not None
            is_close = both_numeric and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            assert a == b or is_close, f"{actual_row} != {expected_row}"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
