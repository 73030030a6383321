"""Small synthetic test tables covering nulls, duplicates, ties and malformed records."""

from __future__ import annotations

import json
import math
from datetime import timedelta
from itertools import cycle

from tests.support import at
from tonemill.sources.labelled_csv import COLUMNS

LEXICON_WEIGHTS = {
    "happy": 1,
    "great": 2,
    "fine": 0,
    "bad": -1,
    "worst": -3,
    "ok": 1,
    ":)": 2,
    "Good": 2,
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    " ...",
    "happy",
    "#HAPPY! great great day",
    "unhappy and bad. The worst",
    "worst worst. happy worst worst!",
    "not great, never ever bad; not not happy",
    "happy\u00a0\U0001f389\U0001f389. bad bad bad",
    "o\N{KELVIN SIGN} caf\u00e9 happy\u00e9 \u3067\u3059\u3002 fine",
    " The  lost\tbag\vis\fmine ",
    "bag lost\r\nflight delayed?! https://x.example/a.b",
    "the and of",
    "happy " + "so bad. very great! " * 400,
]


def _make_tweets() -> list[dict]:
    places = [None, (0, 0), (-0.5, 0), (90, -180), (91, 3), (math.nan, 1), (None, 2)]
    tags = [
        None,
        [],
        ["Joy", "joy", "", None],
        ["\u00c9t\u00e9", "a"],
        list("bcdefghijklm"),
    ]
    languages = ["en", "en", "en", "EN", "en", "en", None, "en", "en", "en-gb", "en"]
    rows = []
    for tweet_id, text, place, hashtags, lang in zip(
        range(1, 97),
        cycle(EDGE_CASE_TEXTS),
        cycle(places),
        cycle(tags),
        cycle(languages),
    ):
        created_at = at(3 + tweet_id % 2, 23, 59, 59, 999_999) + timedelta(
            microseconds=tweet_id % 3
        )
        rows.append(
            {
                "tweet_id": tweet_id,
                "created_at": created_at,
                "received_at": created_at
                + timedelta(minutes=10, microseconds=tweet_id % 5 - 2),
                "author_id": tweet_id % 9 if tweet_id % 16 else 1000,
                "followers": None if tweet_id % 5 == 0 else 2**31 - 1,
                "text": text,
                "lang": lang,
                "retweet_of": [None, 7, 8, 4, 5000][tweet_id % 5],
                "reply_to": [tweet_id - 1, tweet_id - 3, 6, tweet_id, tweet_id + 1, -5][
                    tweet_id % 6
                ],
                "hashtags": hashtags,
                "place": place and {"lat": place[0], "lon": place[1]},
            }
        )
    late_arrival = {"received_at": at(9)}
    return [
        *rows,
        *rows[4:9],
        rows[5] | late_arrival,
        rows[21] | late_arrival | {"lang": "fr"},
        rows[23]
        | late_arrival
        | {"text": "happy great", "created_at": at(8), "retweet_of": None},
        rows[38] | late_arrival | {"text": "happy but worst. bad"},
    ]


def status(tweet_id: int, text: str | None = "happy great", **overrides) -> str:
    """Build the JSON feed payload for a tweet."""
    defaults = {"user": {"id": 7}, "lang": "en", "timestamp_ms": "1741564829829"}
    return json.dumps({"id": tweet_id, "text": text} | defaults | overrides)


def make_delete_notice(tweet_id: int) -> str:
    """Build the JSON feed payload for a tweet deletion."""
    return json.dumps({"delete": {"status": {"id": tweet_id, "user_id": 7}}})


def _make_feed_lines() -> list[dict]:
    payloads = [
        make_delete_notice(7),
        *(status(tweet_id, text) for tweet_id, text in enumerate(EDGE_CASE_TEXTS)),
        status(5, "happy worst bad. bad"),
        status(5, "happy", lang="de"),
        status(6),
        make_delete_notice(6),
        make_delete_notice(6),
        make_delete_notice(404),
        status(2**63 - 1, user=None, timestamp_ms="soon"),
        status(30, user={"id": "7"}, lang=None, timestamp_ms=17),
        status(31)[:-9],
        status(32) + " and more",
        f"[{status(33)}]",
        '{"id": "34", "text": "happy", "lang": "en"}',
        '{"id": 35, "text": 12, "lang": "en"}',
        '{"limit": {"track": 12, "timestamp_ms": "1741564829829"}}',
        '{"limit": {"track": "many"}}',
        *("", " \r", "\u00a0", "null", "{}", "503 Service Unavailable"),
    ]
    return [
        {
            "line_id": line_id,
            "received_at": at(10, line_id // 20, 59 - line_id),
            "payload": payload,
        }
        for line_id, payload in enumerate(payloads)
    ]


def _make_airline_tweets() -> list[dict]:
    labels = [
        "negative",
        "positive",
        "neutral",
        "negative",
        None,
        "Negative",
        " neutral",
    ]
    timestamps = [
        "2025-01-31 17:05:09 -0800",
        "2025-02-01 00:30:00 +0530",
        "2025-02-07 23:59:59 +0000",
        "2025-02-08 00:00:00 +0000",
        "2025-02-12 10:00:00 +0100",
        "2025-02-30 10:00:00 +0000",
        "2025-02-03T10:00:00Z",
        "31/01/2025",
        None,
    ]
    column_values = {
        "airline_sentiment": labels,
        "negative_reason": [None, "Late", "Unknown", "late"],
        "airline": ["Aero", "aero", None, "Aero", ""],
        "text": EDGE_CASE_TEXTS,
        "tweet_created": timestamps,
    }
    return [
        {"row_id": row_id}
        | {name: values[row_id % len(values)] for name, values in column_values.items()}
        for row_id in range(-3, 150)
    ]


CSV_HEADER = ",".join(COLUMNS)

CSV_FILES = [
    "",
    CSV_HEADER,
    f"{CSV_HEADER}\r\n",
    f'{CSV_HEADER}\n1,positive,1,,Aero,ann,0,"hi, there",t\n\n2,negative,1,,Aero,bo,0,"one\ntwo",t\n',
    f'{CSV_HEADER}\r\n1,neutral,1,,Aero,al,0,"say ""x""\r\nnow",t\r\n\r\n3,,,,,,,"",\r\n4\r\n1,,,,,,,,',
    f'{CSV_HEADER}\n5,neutral,1,,Aero,cy,0, pad \\,t,extra\n2.97E+12,neutral,1,,Aero,di,0,5" tall,t',
    f'{CSV_HEADER}\n02,neutral,1,,Aero,ed,0,\U0001f389,t\n2,positive,1,,Aero,bo,0,new,"breaks, off\n',
    f'{CSV_HEADER}\n6,neutral,1,,Aero,fe,0,"never closed\n7,neutral,1,,Aero,gi,0,swallowed,t',
]


def _make_topic_messages() -> list[dict]:
    values = [
        "NEGATIVE",
        "NEGATIVE",
        "POSITIVE",
        "NEGATIVE",
        "NOT_UNDERSTOOD",
        None,
        "junk",
    ]
    offsets = [
        *range(60, 90),
        95,
        96,
        2**20 - 1,
        2**20,
        2**20 + 2,
        2**42 - 1,
        2**42,
        2**50,
    ]
    rows = [
        {
            "offset_no": offset,
            "topic": topic,
            "partition_no": partition,
            "sent_at": at(1, 23, 30) + timedelta(minutes=15 * (offset * 7 % 5)),
            "msg_key": EDGE_CASE_TEXTS[(offset + partition) % len(EDGE_CASE_TEXTS)],
            "msg_value": values[(offset + len(topic)) % len(values)],
        }
        for topic, partition in (("happy", 0), ("happy", 1), ("a/b=c", 0))
        for offset in offsets
    ]
    retries = [row | {"offset_no": row["offset_no"] + 1000} for row in rows[:8]]
    quiet_topic_row = rows[9] | {"topic": "quiet", "msg_value": "NEUTRAL"}
    spike_rows = [
        {
            "topic": "news",
            "partition_no": 0,
            "offset_no": offset,
            "msg_value": values[offset % 7],
        }
        | {"sent_at": at(1, 23) + timedelta(hours=hours), "msg_key": text}
        for offset, (hours, text) in enumerate(
            [(0, "calm")] * 8
            + [(24, "The storm, STORM")] * 6
            + [(24, ""), (25, "hail")] * 3
        )
    ]
    return [*rows, *rows[::4], *retries, quiet_topic_row, *spike_rows, *spike_rows[::3]]


def _make_scored_rows() -> list[dict]:
    outcomes = {
        (1, "random_forest"): [
            (0, 0),
            (0, 1),
            (1, 1),
            (2, 7),
            (None, 0),
            (1, math.nan),
        ],
        (1, "logistic_regression"): [
            (0, 1),
            (0, 0),
            (1, 1),
            (2, 0),
            (None, 0),
            (1, None),
        ],
        (2, "random_forest"): [(0, 0)] * 9,
        (2, "logistic_regression"): [(0, 1)] * 7,
        (3, "decision_tree"): [(0, 0), (1, 0)],
        (3, "boosted_trees"): [(0, 1), (1, 1)],
        (4, "random_forest"): [(1, 1)],
        (5, "unfinished"): [(None, None)],
        (6, "random_forest"): [(1, 1)],
        (6, "logistic_regression"): [(1, 1)],
    }
    confidences = cycle([0.0, 0.3, 0.7, 1.0, None, 1.5, math.nan])
    rows = [
        {
            "example_id": example_id,
            "run_id": run_id,
            "model": model,
            "confidence": next(confidences),
        }
        | {"label": label, "prediction": prediction}
        for (run_id, model), pairs in outcomes.items()
        for example_id, (label, prediction) in enumerate(pairs)
    ]
    return rows + rows[12:15]


TOPIC_PHRASES = [
    ("joy", "#Happy"),
    ("joy", "great"),
    ("joy", "happy"),
    ("joy", "great happy"),
    ("trouble", "lost  bag"),
    ("trouble", "bad bad"),
    ("trouble", "2025"),
    ("all", None),
    ("all", ""),
    ("none", "happy xylophone"),
]

TABLES = {
    "tweets": _make_tweets(),
    "feed_lines": _make_feed_lines(),
    "airline_tweets": _make_airline_tweets(),
    "airline_csv_files": [
        {"file_id": file_id, "file_name": "same.csv", "csv_text": text}
        for file_id, text in enumerate(CSV_FILES, start=-4)
    ],
    "topic_messages": _make_topic_messages(),
    "scored_rows": _make_scored_rows(),
    "rated_sentences": [
        {"sentence_id": sentence_id, "sentence": text, "rating": rating}
        for sentence_id, text, rating in zip(
            range(220), cycle(EDGE_CASE_TEXTS), cycle([0, 1, 2, 3, 4, 5, None])
        )
    ],
    "lexicon": [
        {"token": token, "weight": weight} for token, weight in LEXICON_WEIGHTS.items()
    ],
    "stop_words": [{"word": word} for word in ("the", "and", "of", "is", "so")],
    "track_phrases": [
        {"phrase_id": phrase_id, "topic": topic, "phrase": phrase}
        for phrase_id, (topic, phrase) in enumerate(TOPIC_PHRASES)
    ],
    "documents": [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
}
