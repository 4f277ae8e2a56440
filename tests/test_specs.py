"""Every job, report and stream with a SQL spec returns the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from termshift.cli import commands
from termshift.specs import list_spec_names, load_spec_sql
from tests.support import to_multiset, run_sql


@pytest.fixture(scope="module")
def results(spark, any_dir):
    """Submit each command with a SQL spec to a thread pool and yield the futures by name."""
    commands_by_name = commands()

    def run_command(name):
        return commands_by_name[name](spark, any_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_command, name) for name in list_spec_names()}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_spec_names())
def test_result_matches_sql_spec(results, any_dir, name):
    actual = results[name].result()
    expected = run_sql(any_dir, load_spec_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
