"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from tallyloom import cli
from tests.support import rows, write_table


def test_every_command_is_documented():
    doc_paths = Path(__file__).parent.parent.glob("docs/*.md")
    text = "".join(path.read_text(encoding="utf-8") for path in doc_paths)
    assert set(re.findall(r"^## `(\w+)`", text, re.MULTILINE)) == set(
        cli.discover_entry_points()
    )


def test_save_option_writes_result_as_parquet(spark, tmp_path, output_dir):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "one.txt").write_bytes(b"to be\r\nor not  to")
    (tmp_path / "texts" / "two.txt").write_bytes(b"be")
    cli.main(["word_count", str(tmp_path / "texts"), "--save", output_dir])
    assert rows(spark.read.parquet(output_dir)) == [
        ("be", 2),
        ("not", 1),
        ("or", 1),
        ("to", 2),
    ]


def test_unrelated_tables_are_not_read_as_plain_text(tmp_path):
    with pytest.raises(FileNotFoundError, match="documents"):
        cli.main(["word_count", write_table(tmp_path, "movies", [(1, "A title")])])
