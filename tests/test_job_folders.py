"""What jobs leave in the folder that their caller names."""

from __future__ import annotations

from tests.support import assert_same_rows, records, to_sorted_tuples
from tonemill.learning.sentence_model import SentenceModel
from tonemill.operators.labels import LABEL_COLUMN
from tonemill.operators.lexicon import load_lexicon
from tonemill.plans import features, inputs, labelled, metrics, scoring, serving


def test_a_derived_lexicon_can_be_loaded_as_a_scorer(spark, small_tables, tmp_path):
    polarities = scoring.derive_lexicon(spark, small_tables, f"{tmp_path}/lexicon")
    weights = load_lexicon(spark.read.parquet(f"{tmp_path}/lexicon")).weights
    assert weights and weights == dict(
        to_sorted_tuples(polarities.select("token", "weight"))
    )


def test_the_stored_mapping_names_the_label_of_each_stored_row(
    spark, small_tables, tmp_path
):
    features.labelled_feature_table(spark, small_tables, str(tmp_path))
    rows, names = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("features", "labels")
    )
    expected = inputs.read_labelled_tweets(spark, small_tables).select(
        "row_id", LABEL_COLUMN
    )
    assert_same_rows(rows.join(names, "label").select("row_id", LABEL_COLUMN), expected)


def test_the_saved_sentence_model_gives_the_reported_classes(
    spark, small_tables, tmp_path
):
    reported = serving.train_sentence_model(spark, small_tables, f"{tmp_path}/model")
    model = SentenceModel.load(f"{tmp_path}/model")
    again = model.predict(inputs.rated_sentences(spark, small_tables))
    columns = ["sentence_id", "predicted_class"]
    assert_same_rows(again.select(*columns), reported.select(*columns))


def test_each_runs_report_file_has_the_returned_lines(spark, small_tables, tmp_path):
    lines = metrics.metrics_report_text(spark, small_tables, f"{tmp_path}/reports")
    assert not lines.isEmpty()
    for line in records(lines):
        (file,) = tmp_path.glob(f"reports/run_id={line['run_id']}/part-*")
        written = file.read_text().splitlines()[line["line_no"] - 1]
        assert (
            written
            == f"{line['caption']}{'' if line['figure'] is None else line['figure']}"
        )


def test_quarantines_hold_what_is_not_loaded(spark, awkward_tables, tmp_path):
    def quarantine_of(job) -> int:
        job(spark, awkward_tables, f"{tmp_path}/{job.__name__}")
        return spark.read.parquet(f"{tmp_path}/{job.__name__}/quarantine").count()

    damage = records(labelled.csv_damage_report(spark, awkward_tables))
    broken = sum(file["short_records"] + file["long_records"] for file in damage)
    unusable = labelled.validate_labelled_rows(spark, awkward_tables).where(
        "verdict != 'usable'"
    )
    assert quarantine_of(labelled.load_labelled_csv_multiline) == broken > 0
    assert quarantine_of(labelled.merge_label_deliveries) >= broken
    assert quarantine_of(labelled.validate_labelled_rows) == unusable.count() > 0
