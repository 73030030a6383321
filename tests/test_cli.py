"""End-to-end tests for the CLI commands, from argument parsing to output."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from datetime import date

import pytest

from tests import awkward
from tests.support import to_sorted_tuples
from tonemill.cli import build_parser, main
from tonemill.plans.catalog import JOBS
from tonemill.sinks.brokers import FolderBroker, KafkaBroker
from tonemill.streaming.topics import SentimentCounts

LABELLED_TEXTS = {
    f"{text} {i}": label
    for i in range(30)
    for text, label in (("happy", "POSITIVE"), ("happy bad bad", "NEGATIVE"))
}


def publish(base_dir, *options: str) -> None:
    path_args = [
        "--input",
        f"{base_dir}/input",
        "--checkpoint",
        f"{base_dir}/checkpoint",
    ]
    main(["publish", "joy", "--once", *path_args, *options])


def write_input_lines(base_dir, *lines: str) -> None:
    (base_dir / "input").mkdir()
    (base_dir / "input" / "lines").write_text("\n".join(lines))


def test_publish_uses_default_keyword_and_two_second_interval():
    command = (
        "publish joy --input in --lexicon words --checkpoint progress --kafka host:9092"
    )
    options = build_parser().parse_args(command.split())
    assert (options.keywords, options.interval) == (("happy",), "2 seconds")
    assert options.broker == KafkaBroker("host:9092")


def test_publish_requires_topic(capsys):
    with pytest.raises(SystemExit):
        main(
            "publish --input in --lexicon words --checkpoint progress --console".split()
        )
    assert "required: topic" in capsys.readouterr().err


def test_raw_feed_is_published_and_counted(spark, tmp_path, awkward_tables):
    write_input_lines(
        tmp_path, *[awkward.status(1, "Bad bag")] * 2, awkward.status(2, "happy"), "{"
    )
    lexicon_arg = f"--lexicon={awkward_tables}/lexicon.parquet"
    publish(
        tmp_path,
        "--format=feed",
        "--keywords=bag",
        lexicon_arg,
        f"--folder={tmp_path}/out",
    )
    messages_df = FolderBroker(f"{tmp_path}/out").read(spark)
    assert (
        to_sorted_tuples(messages_df.select("topic", "key", "value"))
        == [("joy", "Bad bag", "NEGATIVE")] * 2
    )

    path_args = [f"--folder={tmp_path}/out", f"--output={tmp_path}/counts"]
    main(["follow", "sentiment-counts", "--topics=joy", "--once", *path_args])
    counts_df = SentimentCounts(spark, f"{tmp_path}/counts").read()
    assert to_sorted_tuples(counts_df) == [("joy", "NEGATIVE", 2, 1.0)]


def test_raw_feed_is_routed_to_all_matching_topics(spark, tmp_path, awkward_tables):
    write_input_lines(tmp_path, awkward.status(1, "bag lost"))
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("input", "checkpoint", "folder")
    ]
    phrases_arg = f"--phrases={awkward_tables}/track_phrases.parquet"
    lexicon_arg = f"--lexicon={awkward_tables}/lexicon.parquet"
    main(["route", "--once", "--format=feed", phrases_arg, lexicon_arg, *path_args])
    topics_df = FolderBroker(f"{tmp_path}/folder").read(spark).select("topic")
    assert to_sorted_tuples(topics_df) == [("all",), ("trouble",)]


def test_console_sink_prints_every_message_in_batch(
    spark, tmp_path, awkward_tables, capsys
):
    write_input_lines(
        tmp_path,
        *(
            awkward.status(tweet_id, text)
            for tweet_id, text in enumerate(LABELLED_TEXTS)
        ),
    )
    publish(
        tmp_path,
        "--format=feed",
        f"--lexicon={awkward_tables}/lexicon.parquet",
        "--console",
    )
    expected = [f"joy\t{label}\t{text!r}" for text, label in LABELLED_TEXTS.items()]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)


def test_executors_echo_every_published_message(tmp_path, awkward_tables, pytestconfig):
    write_input_lines(
        tmp_path,
        *(
            awkward.status(tweet_id, text)
            for tweet_id, text in enumerate(LABELLED_TEXTS)
        ),
    )
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("input", "checkpoint", "folder")
    ]
    options = [
        "--once",
        "--echo",
        "--format=feed",
        f"--lexicon={awkward_tables}/lexicon.parquet",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "tonemill", "publish", "joy", *options, *path_args],
        cwd=pytestconfig.rootpath,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    output = result.stdout + result.stderr
    assert all(
        output.count(f"{label}\t{text!r}") == 1
        for text, label in LABELLED_TEXTS.items()
    )


@pytest.mark.parametrize(
    ("kind", "option"),
    [("logistic_regression", "--classifier"), ("sentence_model", "--sentence-model")],
)
def test_trained_model_labels_stream(spark, tmp_path, medium_tables, kind, option):
    main(["train", kind, "--tables", medium_tables, "--model", f"{tmp_path}/model"])
    write_input_lines(
        tmp_path, json.dumps({"text": "happy thanks great crew", "lang": "en"})
    )
    publish(
        tmp_path,
        "--format=json",
        option,
        f"{tmp_path}/model",
        "--folder",
        f"{tmp_path}/out",
    )
    assert to_sorted_tuples(
        FolderBroker(f"{tmp_path}/out").read(spark).select("value")
    ) == [("POSITIVE",)]


@pytest.mark.parametrize("view", ["sentiment-counts", "hourly-sentiment"])
def test_follow_once_processes_available_data(
    spark, tmp_path, awkward_tables, capsys, view
):
    main(
        [
            "follow",
            view,
            "--tables",
            awkward_tables,
            "--output",
            str(tmp_path),
            "--once",
        ]
    )
    assert "POSITIVE" in capsys.readouterr().out


def test_report_writes_single_file_from_csv_with_any_column_order(spark, tmp_path):
    examples = [
        "awful,1,negative",
        "gate,2,neutral",
        '"lovely, thanks",3,positive',
        ",4,neutral",
    ]
    (tmp_path / "in.csv").write_text(
        "\n".join(["text,votes,airline_sentiment", *examples * 30])
    )
    main(["report", f"{tmp_path}/in.csv", f"{tmp_path}/report"])
    (part_file,) = (tmp_path / "report").glob("part-*")
    lines = part_file.read_text().splitlines()
    assert len(lines) == 15
    assert (lines[0], lines[-1]) == (" Random Forest:", "The best accuracy is of  1.0")


def test_backfill_accepts_date_range(spark, tmp_path, awkward_tables):
    date_args = ["--first-day", "2025-03-04", "--last-day", "2025-03-05"]
    main(
        [
            "backfill",
            "--tables",
            awkward_tables,
            "--output",
            f"{tmp_path}/scores",
            *date_args,
        ]
    )
    days_df = spark.read.parquet(f"{tmp_path}/scores").select("tweet_day").distinct()
    assert to_sorted_tuples(days_df) == [(date(2025, 3, 4),), (date(2025, 3, 5),)]


def test_run_writes_result_and_rejects_overwrite(
    spark, tmp_path, awkward_tables, capsys
):
    command = [
        "run",
        "weighted_metrics",
        "--tables",
        awkward_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    main(command)
    with pytest.raises(SystemExit):
        main(command)
    assert "already exists" in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/out").count() == 9


def test_run_accepts_folder_only_for_jobs_that_support_it(
    spark, tmp_path, small_tables, capsys
):
    options = ["--tables", small_tables, "--folder", f"{tmp_path}/lexicon"]
    main(["run", "derive_lexicon", *options])
    assert spark.read.parquet(f"{tmp_path}/lexicon").columns == ["token", "weight"]
    with pytest.raises(SystemExit):
        main(["run", "weighted_metrics", *options])
    assert "takes no folder" in capsys.readouterr().err


def test_lists_every_job_with_description(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
