"""Tests for the sync jobs: results on full datasets and behaviour across runs."""

from datetime import date
from pathlib import Path

import pytest

from showtally.functions.text import WHITESPACE
from showtally.plans.catalog.records import read_lineup_csv
from tests.support import (
    to_multiset,
)

POSTER_URL = "https://img.primary.example/art.jpg"
HEADER = " Status ,TITLE,genre,poster_url,cast\n"


def _write_files(root: Path, files: dict[str, str]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content.encode())
    return str(root)


def test_reads_lineup_csv_with_many_blank_columns(spark, tmp_path):
    blank_columns = "," * 300
    root = _write_files(
        tmp_path,
        {
            "a.csv": f"{HEADER.strip()}{blank_columns}synopsis\n,A,,,{blank_columns}far\n"
        },
    )
    lineup = read_lineup_csv(spark, root)
    assert set(to_multiset(lineup, "title", "synopsis", "rating")) == {("A", "far", "")}
