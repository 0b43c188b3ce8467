import pytest

from battedball.queries import expected
from battedball.queries.index import all_queries
from tests.builders import assert_same_rows


@pytest.mark.parametrize("name", expected.list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, duck, name):
    actual_df = all_queries()[name](spark, data_dir)
    expected_relation = duck.sql(expected.build_query_sql(name))
    expected_rows = expected_relation.fetchall()

    assert expected_rows
    assert actual_df.columns == expected_relation.columns
    assert_same_rows(actual_df.collect(), expected_rows)
