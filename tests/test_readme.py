"""Check that the README stays in sync with the library."""

import re
from pathlib import Path

from lotpulse import cli
from lotpulse.queries.registry import get_queries

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_every_query_and_job_is_documented():
    names = [*get_queries(), *cli.BATCH_JOBS, *cli.STREAM_JOBS]
    assert [name for name in names if f"| `{name}`" not in README] == []


def test_cli_examples_parse():
    commands = re.findall(
        r"^lotpulse (\w+ \S+ --.*)", README.replace("\\\n", ""), re.MULTILINE
    )
    assert commands
    for command in commands:
        cli.build_parser().parse_args(command.split())


def test_python_example_runs(spark, fleet_dir, capsys):
    example = re.search(r"```python\n(.*?)```", README, re.DOTALL)[1]
    patched_example = example.replace("/data/telemetry", fleet_dir).replace(
        "build_session()", "spark"
    )
    exec(patched_example, {"spark": spark})
    assert "critical" in capsys.readouterr().out
