"""The command-line runner finds every plan query and runs one."""

from stratus.__main__ import main


def test_runs_a_query_with_parameters(spark, small, capsys):
    assert main(["quality_summary", small, "--day", "2025-04-15", "--rows", "1"]) == 0
    assert "total_records" in capsys.readouterr().out
