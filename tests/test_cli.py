"""Tests for the command-line interface."""

import pytest

from termshift.cli import commands, main
from tests.support import index_by_key, day, make_server_field, make_service


def test_result_can_be_saved(spark, empty_dir, tmp_path):
    output_path = str(tmp_path / "listing")
    assert (
        main(
            [
                "package_listing",
                empty_dir,
                "--keywords",
                "oxu",
                "größe",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert index_by_key(spark.read.parquet(output_path), "keyword", "package_id") == {
        "oxu": 2,
        "größe": 4,
    }


def test_validation_error_prints_message_and_exits_nonzero(empty_dir, capsys):
    assert (
        main(["compensate_campaign", empty_dir, "--sid-min", "9", "--sid-max", "3"])
        == 1
    )
    assert "reversed" in capsys.readouterr().err


@pytest.mark.usefixtures("many_partitions")
def test_show_prints_first_rows_in_position_order(make_tables, capsys):
    fields = [make_server_field(n, str(n % 13)) for n in range(400)]
    data_dir = make_tables(
        services=[make_service(n) for n in range(400)], service_fields=fields
    )
    assert main(["server_listing", data_dir, "--show", "3"]) == 0
    printed_rows = [
        line.split("|")[1:3] for line in capsys.readouterr().out.splitlines()[3:6]
    ]
    assert [tuple(map(int, row)) for row in printed_rows] == [(1, 0), (2, 13), (3, 26)]


def test_every_command_prints_help(capsys):
    for name in commands():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert "--save" in capsys.readouterr().out
