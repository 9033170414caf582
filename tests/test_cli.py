"""Tests for the command-line interface, using synthetic input files."""

import json

import pytest

from changewright.cli import COMMANDS, main
from tests.support import md5, write_files, read_output_lines


@pytest.fixture(autouse=True)
def files(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "comma/meta.dat": ["a,b,c,d,e,f"],
            "comma/a.csv": ["1,I,,,x,y"],
            "pipe/meta.csv": ["column", *"abcdefgh"],
            "pipe/a.csv": ['t|1|I|etl|||"7"|Ida'],
        },
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_flatten_prints_rows(tmp_path, capsys):
    main(["flatten", f"{tmp_path}/comma {tmp_path}/comma", "--delimiter", ";"])
    assert capsys.readouterr().out.count("1;I;x;y;a.csv") == 2


@pytest.mark.parametrize(
    "command", ["change-key", "change-key-wide", "stream-change-key"]
)
def test_change_key_commands_write_csv(tmp_path, command):
    options = ["--key-count", "1", "--width", "8", "--mode", "images"]
    if command.startswith("stream"):
        options += ["--file-format", "csv"]
    main([command, f"{tmp_path}/pipe", "--output", f"{tmp_path}/out", *options])
    assert read_output_lines(tmp_path / "out") == [f"t,1,I,etl,7,Ida,a.csv,{md5('7')}"]


def test_feeds_command_reads_settings_file(spark, tmp_path):
    feed = {
        "inputs": [f"{tmp_path}/pipe"],
        "sidecar": f"{tmp_path}/pipe/meta.csv",
        "key_count": 1,
    }
    (tmp_path / "feeds.json").write_text(json.dumps([{"name": "people", **feed}]))
    format_options = ["--file-format", "parquet"]
    main(
        [
            "feeds",
            f"{tmp_path}/feeds.json",
            "--output",
            f"{tmp_path}/out",
            *format_options,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out/people").first().h == "Ida"


def test_query_command_runs_named_query(data_root, capsys):
    main(["query", "key_count_check", str(data_root / "sf0.001")])
    assert "largest_group" in capsys.readouterr().out


def test_invalid_settings_exit_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "change-key",
                f"{tmp_path}/pipe",
                "--output",
                f"{tmp_path}/out",
                "--key-count",
                "1",
            ]
        )
    assert "would overlap the metadata" in capsys.readouterr().err


def test_legacy_read_and_write_options(tmp_path):
    write_files(tmp_path, {"deep/er/a b.csv": ['t|1|I|""|||"7"|Ida']})
    command = [
        "change-key",
        f"{tmp_path}/deep",
        "--key-count",
        "1",
        "--mode",
        "images",
        "--recursive",
    ]
    main([*command, "--output", f"{tmp_path}/legacy", "--legacy-form"])
    main([*command, "--output", f"{tmp_path}/escaped", "--escaped-names"])
    assert read_output_lines(tmp_path / "legacy") == [
        f"t,1,I,,7,Ida,a%20b.csv,{md5('7')}"
    ]
    assert read_output_lines(tmp_path / "escaped") == [
        f't,1,I,"",7,Ida,a%20b.csv,{md5("7")}'
    ]


def test_flatten_accepts_escape_character(tmp_path, capsys):
    write_files(tmp_path, {"comma/a.csv": [r'1,I,,,"say \"a,b\"",y']})
    main(["flatten", f"{tmp_path}/comma", "--escape", "\\"])
    assert '1|I|say "a,b"|y|a.csv' in capsys.readouterr().out
