"""Tests for the command-line interface."""

import pytest

from branchwork.cli import main
from branchwork.jobs import JOBS
from branchwork.sources.catalog import read_table


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        main([job, "--help"])
    assert exc_info.value.code == 0
    assert "--source" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["rebuild_groups", "--source", "in", "--output", "out"], "--run-id"),
    ],
)
def test_scheduled_jobs_reject_missing_required_arguments(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err
