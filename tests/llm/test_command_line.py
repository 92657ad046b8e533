"""Tests for running corpus jobs from the command line."""

from pathlib import Path

import pytest

from brimwatch.llm.__main__ import main


def test_job_writes_output_files_and_saves_result(
    spark, corpus_dir, tmp_path, output_dir
):
    main(
        [
            "shuffled_shards",
            corpus_dir,
            "--output",
            output_dir,
            "--save",
            str(tmp_path / "places"),
        ]
    )
    assert len(list(Path(output_dir, "shards").glob("shard=*"))) == 16
    assert spark.read.parquet(str(tmp_path / "places")).count() == 1000


def test_help_lists_only_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert "duplicate_groups" in help_text and "read_table" not in help_text
