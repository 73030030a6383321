"""Tests for raw feed parsing. All lines, including the malformed ones, are synthetic."""

from __future__ import annotations

from tests.awkward import make_delete_notice, status
from tests.support import at, create_df, records
from tonemill.sources.feed import parse_feed

LINES_BY_KIND = {
    "status": [
        status(1),
        f"  {status(2)}\r\n",
        status(-3, ""),
        status(4, delete=5, limit=[]),
    ],
    "delete": [make_delete_notice(1), '{"id": 1, "delete": {"status": {"id": 2}}}'],
    "limit": ['{"limit": {"track": 0}}'],
    "keep_alive": ["", " \t\r\n"],
    "unusable": [
        *(status(1)[:end] for end in range(1, len(status(1)))),
        status(1) + status(2),
        f"{status(1)},{status(2)}",
        status(1) + "]",
        f"[{status(1)}]",
        status(1, None),
        status(2**63),
        '{"id": 1.0, "text": "a"}',
        '{"id": 1e3, "text": "a"}',
        '{"id": "1", "text": "a"}',
        '{"id": 1, "text": ["a"]}',
        '{"ID": 1, "Text": "a"}',
        "{'id': 1, 'text': 'a'}",
        '{"id": 1, "text": "a", "extra": {"cut": tru}}',
        '{"user": {"id": 1}, "text": "a"}',
        '{"delete": {"status": {"id": "1"}}}',
        "\u00a0",
        "17",
    ],
}


def parse_payloads(spark, *payloads):
    return records(parse_feed(create_df(spark, "payload string", *payloads)))


def test_classifies_each_line_as_first_matching_kind(spark):
    kind_by_line = {
        line: kind for kind, lines in LINES_BY_KIND.items() for line in lines
    }
    assert {
        row["payload"]: row["kind"] for row in parse_payloads(spark, *kind_by_line)
    } == kind_by_line


def test_status_preserves_id_precision_and_decodes_text(spark):
    (row,) = parse_payloads(
        spark, status(2**53 + 1, 'a "b"\n\U0001f389', timestamp_ms="1741564829829")
    )
    assert row["tweet_id"] == 2**53 + 1
    assert row["text"] == 'a "b"\n\U0001f389'
    assert row["created_at"] == at(10, 0, 0, 29, 829_000)
    assert (row["author_id"], row["lang"]) == (7, "en")


def test_status_parses_missing_or_invalid_optional_fields_as_null(spark):
    lines = [
        '{"id": 1, "text": "a"}',
        status(2, user=[7], lang=5, timestamp_ms="-5"),
        status(3, user={"id": 1.5}, lang={}, timestamp_ms="9" * 18),
        status(4, user="7", lang=None, timestamp_ms="9" * 30),
    ]
    actual = {
        (r["kind"], r["created_at"], r["author_id"], r["lang"])
        for r in parse_payloads(spark, *lines)
    }
    assert actual == {("status", None, None, None)}


def test_unrelated_duplicate_key_in_user_preserves_author_id(spark):
    (row,) = parse_payloads(
        spark, '{"id": 1, "text": "a", "user": {"id": 7, "name": "x", "name": "y"}}'
    )
    assert (row["kind"], row["author_id"]) == ("status", 7)
