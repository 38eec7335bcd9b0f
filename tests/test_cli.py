"""The command line runs a named job on a table folder."""

from __future__ import annotations

import pytest

from recsmith.__main__ import main


def test_cli_runs_a_job(spark, sf0001, capsys):
    assert main(["rating_histogram", sf0001, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "rating" in out and "n_rows" in out


def test_cli_rejects_unknown_jobs(sf0001):
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001])
