import pytest

from playframe.catalog import JOBS
from playframe.cli import build_parser, main
from tests.support import assert_same_rows


def test_help_lists_every_job_with_description():
    help_text = " ".join(build_parser().format_help().split())
    for name, job in JOBS.items():
        assert f"{name} {job.__doc__.split()[0]}" in help_text


def test_passes_options_to_job_and_writes_result(spark, small_dir, tmp_path, capsys):
    main(
        [
            "recent_plays",
            small_dir,
            "--count",
            "9",
            "--output",
            f"{tmp_path}/nested",
            "--result",
            f"{tmp_path}/flat",
        ]
    )
    assert "mins_remaining" in capsys.readouterr().out
    assert "shot" in spark.read.parquet(f"{tmp_path}/nested").columns
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/flat"),
        JOBS["recent_plays"](spark, small_dir, count=9),
    )


def test_strict_mode_exits_on_invalid_data(spark, messy_dir):
    with pytest.raises(
        SystemExit, match="players_clean failed: .* Expected a yyyy-MM-ddTHH:mm:ss time"
    ):
        main(["players_clean", messy_dir, "--strict"])
