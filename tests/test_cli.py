"""Tests for the command-line interface."""

from platewise.cli import main
from tests.support import workbooks


def test_list_command_prints_available_queries(capsys):
    main(["list"])
    assert "rank_by_margin" in capsys.readouterr().out
