import json
import subprocess
import sys
from pathlib import Path

import pytest

from callblotter.catalog import JOBS
from callblotter.cli import build_parser, main, build_stream_settings
from callblotter.streaming.settings import CATCH_UP, StreamSettings
from tests.comparison import assert_same_rows
from tests.samples import call, make_code


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a CLI command using the test SparkSession."""
    monkeypatch.setattr("callblotter.cli.build_session", lambda _settings: spark)
    return lambda line: main(line.split())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, expected",
    [
        ("", StreamSettings()),
        ("--catch-up", CATCH_UP),
        ("--catch-up --cap 50", StreamSettings(cap=50, trigger_seconds=None)),
        (
            "--trigger-seconds 0.5 --state-dir state",
            StreamSettings(trigger_seconds=0.5, state_dir="state"),
        ),
    ],
)
def test_stream_options_are_parsed_into_settings(spark, line, expected):
    assert (
        build_stream_settings(
            spark, build_parser().parse_args(["stream_type_counts", *line.split()])
        )
        == expected
    )


def test_options_are_converted_to_parameter_types():
    line = "run_live_tuning_sweep --caps 10 20 --trigger-intervals 0.5 --output-dir 7 --conf a.b=c=d"
    options = build_parser().parse_args(line.split())
    assert (options.caps, options.trigger_intervals, options.output_dir) == (
        [10, 20],
        [0.5],
        "7",
    )
    assert options.conf == [("a.b", "c=d")]


def test_result_is_printed(run, folder, capsys):
    folder.add("service_calls", [call("Earliest", 1), call("Latest", 2)])
    run(f"preview_first_calls --data {folder.path} --count 1")
    stdout = capsys.readouterr().out
    assert "Earliest" in stdout
    assert "Latest" not in stdout


def test_subprocess_prints_all_rows_untruncated_and_exits_cleanly_on_sigterm(
    folder, output_dir
):
    crime_types = [
        f"a type with a name far too long for a narrow column, number {number}."
        for number in range(30)
    ]
    folder.send(*map(call, crime_types * 50))
    line = f"stream_described_calls --data {folder.path} --console --cap 30 --trigger-seconds 20"
    command = [
        sys.executable,
        "-m",
        "callblotter",
        *line.split(),
        "--conf",
        f"spark.checkpoint.dir={output_dir}",
    ]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, text=True
    ) as process:
        unseen_types = set(crime_types)
        while unseen_types and (output_line := process.stdout.readline()):
            unseen_types = {
                crime_type
                for crime_type in unseen_types
                if crime_type not in output_line
            }
        process.terminate()
        assert not unseen_types
        assert process.wait(timeout=120) == 0


def test_end_to_end_from_json_files_through_topic_to_report(spark, run, tmp_path):
    calls_path, codes_path, topic_path, report_path = (
        tmp_path / name for name in ("calls.json", "codes.json", "topic", "report")
    )
    calls_path.write_text(
        json.dumps(
            [call(), call(disposition="ZZZ"), call("Theft", disposition=None)], indent=2
        )
    )
    codes_path.write_text(json.dumps([make_code("HAN", "Handled")], indent=2))
    run(f"publish_call_files --json-path {calls_path} --topic {topic_path}")
    run(
        f"run_call_stream_app --source {topic_path} --code-list {codes_path} --cap 2 --trigger-seconds 0.1 --save {report_path}"
    )
    assert_same_rows(
        spark.read.parquet(str(report_path)), [("Noise", 2, 2, 1), ("Theft", 0, 1, 0)]
    )
