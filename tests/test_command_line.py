"""Test the CLI and check that the README lists every analysis."""

from pathlib import Path

import pytest

from tallyhouse.__main__ import main
from tallyhouse.registry import discover_analyses
from tests.support import assert_rows, read_table_rows


def test_every_analysis_is_listed_and_documented(capsys):
    main(["list"])
    listed_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert listed_names == list(discover_analyses())
    assert [name for name in listed_names if f"`{name}`" not in readme] == []


def test_job_writes_to_specified_output_paths(spark, awkward_dir, tmp_path):
    out_dir = tmp_path / "out"
    save_path = str(tmp_path / "saved")
    main(
        [
            "run",
            "build_shopper_profiles",
            awkward_dir,
            "--out-dir",
            str(out_dir),
            "--save",
            save_path,
        ]
    )
    assert_rows(
        spark.read.parquet(save_path),
        read_table_rows(spark, out_dir / "shopper_profiles"),
    )


@pytest.mark.parametrize(
    "arguments", [["nothing", "in"], ["crosstab", "in", "--out-dir", "out"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments])
