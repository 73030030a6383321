"""Tests for labelled CSV ingestion. The malformed files are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests import by_hand
from tests.awkward import CSV_FILES, CSV_HEADER
from tests.support import (
    create_df,
    in_order,
    read_table_records,
    to_sorted_tuples,
    write_tables,
)
from tonemill.operators.deliveries import LabelStore, load_records
from tonemill.operators.labels import usable_rows
from tonemill.plans.labelled import read_labelled_csv
from tonemill.sources import labelled_csv
from tonemill.sources.labelled_csv import (
    COLUMNS,
    read_lines,
    read_records,
    split_records,
)
from tonemill.sources.large_csv import assemble_records

ARCHIVE_SCHEMA = "file_id bigint, csv_text string"

CSV_FRAGMENTS = [
    *"a,\n\n\r\\",
    "\u00e9 ",
    ',"',
    '",',
    '"\n',
    '\n"',
    'x"y',
    'x""y',
    "\r\n",
]
FUZZED_FILES = [
    f"{CSV_HEADER}\n{body}"
    for body in by_hand.generate_random_texts(CSV_FRAGMENTS, 40, 90)
]


def expected_records(texts):
    return in_order(
        (
            file_id,
            record_no,
            len(fields),
            *(fields + [None] * len(COLUMNS))[: len(COLUMNS)],
        )
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(by_hand.parse_csv_records(text)[1:], start=1)
    )


def write_files(output_dir, texts):
    for file_id, text in enumerate(texts):
        (output_dir / f"labels_{file_id}.csv").write_bytes(text.encode())
    return str(output_dir)


def test_split_records_matches_reference_parser(spark):
    texts = CSV_FILES + FUZZED_FILES
    records_df = split_records(create_df(spark, ARCHIVE_SCHEMA, *enumerate(texts)))
    assert to_sorted_tuples(records_df.drop("record")) == expected_records(texts)


def test_field_with_many_quotes_and_newlines_does_not_overflow_stack(spark):
    escaped_text = 'say ""x""\n' * 100_000
    files_df = create_df(
        spark, ARCHIVE_SCHEMA, (1, f'{CSV_HEADER}\n1,,,,,,,"{escaped_text}",t')
    )
    assert split_records(files_df).first().text == escaped_text.replace('""', '"')


@pytest.mark.parametrize("whole_file_bytes", [0, 200, 10_000])
def test_records_are_independent_of_file_splits(
    spark, tmp_path, configure, whole_file_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "40")
    texts = CSV_FILES + FUZZED_FILES[:15]
    records_df = read_records(
        spark, write_files(tmp_path, texts), whole_file_bytes=whole_file_bytes
    )
    assert to_sorted_tuples(records_df.drop("record")) == expected_records(texts)


@pytest.mark.parametrize("lines_per_chunk", [1, 3])
def test_assembles_records_across_chunk_boundaries(spark, lines_per_chunk):
    lines = [
        ({"id": file_id, "size": len(text.encode())}, 0, line)
        for file_id, text in enumerate(FUZZED_FILES)
        for line in text.removesuffix("\n").split("\n")
    ]
    schema = "file struct<id bigint, size bigint>, split bigint, line string"
    records_df = assemble_records(
        create_df(spark, schema, *lines).coalesce(1), lines_per_chunk
    )
    whole_file_df = split_records(
        create_df(spark, ARCHIVE_SCHEMA, *enumerate(FUZZED_FILES))
    )
    headers = [(file_id, 0, CSV_HEADER) for file_id in range(len(FUZZED_FILES))]
    expected = in_order(
        headers
        + to_sorted_tuples(whole_file_df.select("file_id", "record_no", "record"))
    )
    assert (
        to_sorted_tuples(records_df.select("file.id", "record_no", "record"))
        == expected
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10_000])
def test_restored_files_match_archive(spark, tmp_path, whole_file_bytes):
    archive_df = create_df(spark, ARCHIVE_SCHEMA, *enumerate(CSV_FILES, -1))
    csv_dir = labelled_csv.restore_files(archive_df, f"{tmp_path}/files")
    records_df = read_records(spark, csv_dir, whole_file_bytes=whole_file_bytes)
    assert to_sorted_tuples(records_df) == to_sorted_tuples(split_records(archive_df))
    restored_files = {
        path.name: path.read_bytes().decode() for path in tmp_path.glob("files/*.csv")
    }
    assert restored_files == {
        f"delivery_{n}.csv": text for n, text in enumerate(CSV_FILES, -1)
    }


@pytest.fixture
def scrambled_tables(tmp_path):
    fragments = [
        *"a \t,\\#\r",
        ",,",
        ',"',
        '",',
        'x"y',
        "\n1,2,3,4,5,6,",
        "\r\n1,2,3,4,5,6,7,",
    ]
    bodies = by_hand.generate_random_texts(fragments, 30, 300)
    files = [
        {"file_id": n, "csv_text": f"{CSV_HEADER}\n{body}"}
        for n, body in enumerate(bodies)
    ]
    return write_tables(tmp_path, airline_csv_files=files)


@pytest.mark.parametrize(
    "tables", ["medium_tables", "awkward_tables", "scrambled_tables"]
)
def test_line_reader_treats_each_line_as_a_record(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    expected_rows, ambiguous_count = [], 0
    for file in read_table_records(tables_dir, "airline_csv_files"):
        for line in re.split("\r\n|\r|\n", file["csv_text"])[1:]:
            fields = by_hand.parse_line_fields(line, 8)
            if fields is None:
                ambiguous_count += 1
            elif fields[7] is not None:
                expected_rows.append(
                    (file["file_id"], fields[0], fields[1], fields[4], fields[7])
                )

    rows = to_sorted_tuples(read_labelled_csv(spark, tables_dir))
    for row in expected_rows:
        rows.remove(row)
    assert len(rows) <= ambiguous_count
    assert all(text is not None for *_, text in rows)


def test_uses_header_for_column_names_without_schema(spark, tmp_path):
    csv_dir = write_files(tmp_path, ["text,votes,airline_sentiment\nhi,7,neutral\n"])
    assert to_sorted_tuples(read_lines(spark, csv_dir, schema=None)) == [
        ("hi", "7", "neutral", 0)
    ]


def test_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    texts = [
        "text,airline_sentiment\nhi,neutral\n",
        "airline_sentiment,text\nneutral,hi\n",
    ]
    with pytest.raises(Exception, match="header does not conform"):
        usable_rows(
            read_lines(spark, write_files(tmp_path, texts), schema=None)
        ).collect()


def test_line_numbers_are_independent_of_file_splits(spark, tmp_path, configure):
    body = "".join(f"{line_no}\n" for line_no in range(200))
    csv_dir = write_files(tmp_path, [f"{CSV_HEADER}\n{body}"] * 2)
    configure("spark.sql.files.maxPartitionBytes", "150")
    numbered_df = labelled_csv.with_line_numbers(read_lines(spark, csv_dir), "tweet_id")
    assert numbered_df.count() == 400
    assert numbered_df.where(col("tweet_id").cast("bigint") != col("line_no")).isEmpty()


def test_load_quarantines_records_with_wrong_field_count(spark, tmp_path):
    files_df = create_df(
        spark,
        ARCHIVE_SCHEMA,
        (3, f"{CSV_HEADER}\n1,,,,,,,hi,t\n2,short\n3,,,,,,,hi,t,long"),
    )
    loaded_df = load_records(
        split_records(files_df), f"{tmp_path}/table", f"{tmp_path}/quarantine"
    )
    assert to_sorted_tuples(loaded_df.select("file_id", "tweet_id", "text")) == [
        (3, "1", "hi")
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (3, 2, "too_few_fields", "2,short"),
        (3, 3, "too_many_fields", "3,,,,,,,hi,t,long"),
    ]


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    earlier = (
        1,
        f"{CSV_HEADER}\n1,neutral,,,,,,old,\n2,neutral,,,,,,kept,\n1e3,neutral,,,,,,x,",
    )
    later = (2, f"{CSV_HEADER}\n1,positive,,,,,,newer,\n1,,,,,,,newest,")
    for delivery in (later, earlier, earlier):
        store = LabelStore(spark, str(tmp_path))
        store.merge(split_records(create_df(spark, ARCHIVE_SCHEMA, delivery)))
    assert to_sorted_tuples(
        store.labels.read().select("tweet_id", "airline_sentiment", "text")
    ) == [
        ("1", None, "newest"),
        ("2", "neutral", "kept"),
    ]
    assert to_sorted_tuples(store.quarantine.read().drop("record")) == [
        (1, 3, "bad_tweet_id")
    ]
