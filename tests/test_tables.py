"""Tests for reading stored tables."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tests.support import create_arrow_table, get_physical_plan
from tonemill import files
from tonemill.sources import tables


@pytest.fixture
def eight_cores(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)


@pytest.mark.parametrize(
    ("row_groups", "is_shuffled"), [(1, True), (4, True), (8, False)]
)
def test_repartitions_only_tables_with_few_row_groups(
    spark, tmp_path, eight_cores, row_groups, is_shuffled
):
    rng = random.Random(0)
    table = create_arrow_table(
        "stop_words", [{"word": rng.randbytes(5000).hex()} for _ in range(2400)]
    )
    path = tmp_path / "stop_words.parquet"
    pq.write_table(table, path, row_group_size=2400 // row_groups, compression="none")
    df = tables.read_table(spark, str(tmp_path), "stop_words", spread=True)
    assert ("Exchange" in get_physical_plan(df)) == is_shuffled


def test_iter_data_files_skips_hidden_files_and_folders(spark, tmp_path):
    table_dir = tmp_path / "_table"
    for name in ("day=1/part", "day=1/.part.tmp", "_SUCCESS", "_spark_metadata/0"):
        (table_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (table_dir / name).write_text("abc")
    assert list(files.iter_data_files(spark, str(table_dir))) == [
        (f"file:{table_dir}/day=1/part", 3)
    ]
