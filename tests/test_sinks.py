"""Tests for table and message broker sinks."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import at, create_df, records, to_sorted_tuples
from tonemill.sinks import brokers, tables
from tonemill.sinks.tables import BatchTable, KeyedTable

VERSIONED_SCHEMA = "name string, version int, value string"


def test_new_table_is_empty_with_expected_columns(spark, tmp_path):
    df = BatchTable(spark, f"{tmp_path}/table", VERSIONED_SCHEMA).read()
    assert (df.columns, df.count()) == (["name", "version", "value"], 0)


def test_batch_writes_are_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        BatchTable(spark, str(tmp_path), "id bigint").write(spark.range(2), batch_id)
    assert to_sorted_tuples(BatchTable(spark, str(tmp_path), "id bigint").read()) == [
        (0,),
        (0,),
        (1,),
        (1,),
    ]


def test_uncommitted_batch_is_invisible_and_can_be_retried(spark, tmp_path):
    def raise_connection_error(*_):
        raise ConnectionError

    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables.files, "commit", raise_connection_error)
        table.write(spark.range(5), 0)
    assert table.read().isEmpty()
    table.write(spark.range(5), 0)
    assert table.read().count() == 5


def test_upsert_keeps_latest_version_when_rows_arrive_out_of_order(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, key=["name"], newest_by=["version"]
    )
    table.write(
        create_df(
            spark, VERSIONED_SCHEMA, ("a", 1, "old"), ("a", 3, None), ("b", 1, "first")
        )
    )
    table.write(
        create_df(
            spark,
            VERSIONED_SCHEMA,
            ("a", 2, "late"),
            ("b", 1, "second"),
            (None, 1, "new"),
        )
    )
    assert to_sorted_tuples(table.read()) == [
        (None, 1, "new"),
        ("a", 3, None),
        ("b", 1, "second"),
    ]


def test_compaction_preserves_rows_and_removes_only_current_writer_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_COMPACTION", 2)
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)

    def create_writer():
        return KeyedTable(
            spark, str(tmp_path), VERSIONED_SCHEMA, key=["name"], partition_by=["name"]
        )

    create_writer().write(create_df(spark, VERSIONED_SCHEMA, ("kept", 0, "x")))
    (previous_writer_folder,) = tmp_path.iterdir()
    table = create_writer()
    for version in range(1, 8):
        table.write(
            create_df(spark, VERSIONED_SCHEMA, ("ab"[version % 2], version, "x"))
        )
    assert to_sorted_tuples(table.read()) == [
        ("a", 6, "x"),
        ("b", 7, "x"),
        ("kept", 0, "x"),
    ]
    assert previous_writer_folder.is_dir()
    assert len(list(tmp_path.iterdir())) == 2


def test_delete_removes_rows_from_disk_and_rewrites_only_affected_folders(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, key=["name"], partition_by=["name"]
    )
    table.write(
        create_df(
            spark, VERSIONED_SCHEMA, ("gone", 0, "x"), ("a", 0, "old"), ("b", 0, "x")
        )
    )
    table.write(create_df(spark, VERSIONED_SCHEMA, ("a", 1, "new")))
    unaffected_folder = max(tmp_path.iterdir())
    table.keep_only(col("name") != "gone")
    assert to_sorted_tuples(table.read()) == [("a", 1, "new"), ("b", 0, "x")]
    assert max(tmp_path.iterdir()) == unaffected_folder
    assert list(tmp_path.rglob("name=gone")) == []


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = create_df(
        spark, brokers.MESSAGE_SCHEMA, ("\U0001f389", "POSITIVE", at(1, 2), 7, "joy")
    )
    produced_df = brokers.to_kafka_records(messages_df)
    consumed_df = produced_df.withColumns(
        {
            "key": col("key").cast("binary"),
            "value": col("value").cast("binary"),
            "partition": lit(3),
            "offset": lit(9).cast("bigint"),
            "timestamp": lit(at(5)),
        }
    )
    decoded_df = brokers.from_kafka_records(consumed_df)
    assert records(decoded_df.select(*messages_df.columns)) == records(messages_df)
    assert to_sorted_tuples(brokers.as_topic_messages(decoded_df)) == [
        (9, "joy", 3, at(1, 2), "\U0001f389", "POSITIVE")
    ]

    headerless_df = consumed_df.withColumn("headers", when(lit(False), col("headers")))
    decoded_headerless_df = brokers.from_kafka_records(headerless_df)
    assert to_sorted_tuples(decoded_headerless_df.select("timestamp", "tweet_id")) == [
        (at(5), None)
    ]
