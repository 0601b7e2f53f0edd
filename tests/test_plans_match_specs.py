"""Test that every plan with a SQL spec returns exactly the same result as that spec."""

import pytest

from skyherald.plans.registry import PLANS
from skyherald.plans.specs import list_spec_names
from tests.support import assert_matches_spec, write_tables

PLANS_WITH_SPECS = [name for name in list_spec_names() if name in PLANS]

# These plans return zero-valued summary rows on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_table_constraints": 12,
    "audit_table_keys": 66,
    "load_reference_data": 6,
    "route_diagnostics": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", PLANS_WITH_SPECS)
def test_matches_spec_on_sample_tables(spark, sample_dir, with_siblings, name):
    with_siblings(
        lambda name: assert_matches_spec(
            PLANS[name](spark, sample_dir), name, sample_dir
        )
    )


@pytest.mark.parametrize("name", PLANS)
def test_returns_expected_row_count_on_empty_tables(
    spark, empty_dir, with_siblings, name
):
    def check(name):
        assert len(
            PLANS[name](spark, empty_dir).collect()
        ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)

    with_siblings(check)
