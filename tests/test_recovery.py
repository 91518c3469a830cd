"""Job results match their SQL definitions even when shuffle output is lost mid-run."""

import pytest

from branchwork.definitions import load_sql_definition
from branchwork.jobs import JOBS
from tests.losses import losing_shuffle_output
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["earner_statements", "rebuild_family", "sponsor_closure"]
)
def test_job_recovers_from_lost_shuffle_output(shuffling_spark, unruly, name):
    with losing_shuffle_output(shuffling_spark, every=1) as retried_stages:
        assert_matches_sql(
            JOBS[name](shuffling_spark, unruly), unruly, load_sql_definition(name)
        )
    assert retried_stages
