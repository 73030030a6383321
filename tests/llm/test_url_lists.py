"""Tests for URL block and allow lists. All URLs, credentials and list entries are synthetic."""

from __future__ import annotations

import random

from pyspark.sql.functions import lit

from tests.support import at, create_df, in_order, to_sorted_tuples
from tonemill.llm.url_lists import (
    ACTIONS,
    drop_blocked_captures,
    evaluate_captures,
    build_validity_intervals,
)

ENTRIES_SCHEMA = "rule string, action string, listed_at timestamp"
CAPTURES_SCHEMA = "url string, fetched_at timestamp"

RULE_HISTORY = [
    ("bad.test", "block", at(2)),
    ("BAD.test/", " Block", at(3)),
    ("bad.test", "remove", at(5)),
    ("https://bad.test", "block", at(8)),
    ("bad.test", "remove", at(8)),
    ("bad.test/ok", "allow", at(9)),
    ("[::1]", "block", at(1)),
    (None, "block", at(1)),
    ("/path", "block", at(1)),
    ("good.test", "block", None),
    ("good.test", "shrug", at(1)),
    ("good.test", None, at(1)),
]


def test_builds_validity_intervals_from_entries(spark):
    intervals_df = build_validity_intervals(
        create_df(spark, ENTRIES_SCHEMA, *RULE_HISTORY)
    )
    assert to_sorted_tuples(
        intervals_df.select("rule", "valid_from", "valid_to", "action")
    ) == [
        ("[::1]", at(1), None, "block"),
        ("bad.test", at(2), at(5), "block"),
        ("bad.test", at(8), None, "block"),
        ("bad.test/ok", at(9), None, "allow"),
    ]


def test_edge_case_captures(spark, either_join):
    cases = [
        ("http://bad.test/", at(1, 23, 59, 59, 999_999), True),
        ("http://bad.test/", at(2), False),
        ("http://bad.test/", at(2), False),
        ("http://bad.test/", at(5), True),
        ("http://bad.test/", None, False),
        (" HTTPS://user:pw@WWW.Bad.Test.:8080?x=/ok", at(10), False),
        ("bad.test:80/ok/page#top", at(10), True),
        ("bad.test/ok", at(8), False),
        ("//bad.test/okay", at(10), False),
        ("http://" + "a." * 3000 + "bad.test" + "/b" * 3000, at(10), False),
        ("http://[::1]:80/", at(10), False),
        ("http://notbad.test/bad.test", at(10), True),
        ("http://bad.test@good.test/", at(10), True),
        ("http://bad.test.good.test/", at(10), True),
        ("", at(10), True),
        (None, None, True),
    ]
    entries_df = create_df(spark, ENTRIES_SCHEMA, *RULE_HISTORY)
    extra_columns = {
        name: lit(name) for name in ("row", "capture", "entry", "rule", "kept", "a.b")
    }
    captures_df = create_df(
        spark, f"{CAPTURES_SCHEMA}, expected boolean", *cases
    ).withColumns(extra_columns)
    evaluated_df = evaluate_captures(captures_df, entries_df)
    assert to_sorted_tuples(
        evaluated_df.select("url", "fetched_at", "kept")
    ) == in_order(cases)
    assert to_sorted_tuples(
        drop_blocked_captures(captures_df, entries_df)
    ) == to_sorted_tuples(captures_df.where("expected"))


def test_long_rule_histories_match_reference_replay(spark, either_join):
    rng = random.Random(0)
    rules_by_precedence = [
        "w.a.test/x",
        "w.a.test",
        "a.test/x/y",
        "a.test/x",
        "a.test",
        "b.test",
    ]
    entries = [
        (rng.choice(rules_by_precedence), rng.choice(ACTIONS), at(rng.randint(3, 28)))
        for _ in range(120)
    ]
    hosts = ["w.a.test"] * 3 + ["a.test", "b.test", "c.test"]
    paths = ["", "/x", "/x/y/z", "/y"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), at(rng.randint(1, 30)))
        for _ in range(800)
    ]

    def replay_rules(host: str, path: str, fetched_at) -> tuple:
        for rule in rules_by_precedence:
            domain, slash, path_prefix = rule.partition("/")
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{slash}{path_prefix}/"
            ):
                history = [
                    (t, ACTIONS.index(a))
                    for r, a, t in entries
                    if r == rule and t <= fetched_at
                ]
                if history and (action := ACTIONS[max(history)[1]]) != "remove":
                    return rule, action == "allow"
        return None, True

    rows = [(f"http://{host}{path}", fetched_at) for host, path, fetched_at in captures]
    evaluated_df = evaluate_captures(
        create_df(spark, CAPTURES_SCHEMA, *rows),
        create_df(spark, ENTRIES_SCHEMA, *entries),
    )
    assert to_sorted_tuples(
        evaluated_df.select("url", "fetched_at", "rule", "kept")
    ) == in_order(
        (*row, *replay_rules(*capture)) for row, capture in zip(rows, captures)
    )


def test_empty_tables(spark):
    captures_df = create_df(spark, CAPTURES_SCHEMA, ("bad.test", at(3)))
    entries_df = create_df(spark, ENTRIES_SCHEMA, *RULE_HISTORY)
    assert (
        evaluate_captures(create_df(spark, CAPTURES_SCHEMA), entries_df).collect() == []
    )
    assert evaluate_captures(captures_df, create_df(spark, ENTRIES_SCHEMA)).first().kept
