import math
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelwise.llm import jobs, string_kernel
from reelwise.llm.language_id import KernelRidge, LanguageModel, fit_language_model
from reelwise.llm.string_kernel import LandmarkKernel
from tests.llm.support import collect_sorted_rows, read_sample_table, table
from tests.support import sample_data_dir, to_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic test languages. The first two share the same alphabet.
SYLLABLES = {"ka": "ka ki lo mu", "ak": "ak ik ol um", "zh": "雪 山 水 火 木"}


def generate_utterance(language, seed, n_words=12):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_training_rows(n_per_lang=20):
    return [
        (i, generate_utterance(lang, i), lang)
        for lang in SYLLABLES
        for i in range(n_per_lang)
    ]


def reference_kernel(texts, landmarks):
    def extract_ngrams(text):
        text = f" {text.lower()} "
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    rows = list(map(extract_ngrams, texts))
    columns = list(map(extract_ngrams, landmarks))
    return np.array(
        [[len(a & b) / math.sqrt(len(a) * len(b)) for b in columns] for a in rows]
    )


@pytest.mark.parametrize("step", [None, 5])
def test_kernel_counts_shared_ngrams_regardless_of_batch_size(monkeypatch, step):
    for name in (
        ("CHARS_PER_STEP", "CELLS_PER_BATCH", "GRAMS_PER_PRODUCT") if step else ()
    ):
        monkeypatch.setattr(string_kernel, name, step)
    landmarks = [text for _, text, _ in make_training_rows(4)]
    texts = [
        "",
        "K",
        "KA ki",
        "\0ka",
        "🎬" * 9,
        "İ",
        *landmarks,
        generate_utterance("ka", 99, 300),
    ]
    assert LandmarkKernel(landmarks, 4)(texts) == pytest.approx(
        reference_kernel(texts, landmarks)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = make_training_rows()
    settings = KernelRidge(penalty=0.1)
    model = fit_language_model(table(spark, rows, LABELLED_SCHEMA), settings)
    texts = [row[1] for row in rows]
    new_texts = [generate_utterance("ka", 50), "ak ik lo", "雪 ka um"]
    targets = np.array(
        [[row[2] == lang for lang in model.languages] for row in rows], float
    )
    regularized_gram = reference_kernel(texts, texts) + settings.penalty * np.eye(
        len(texts)
    )
    scores = (
        reference_kernel(new_texts, texts) @ np.linalg.solve(regularized_gram, targets)
    ).clip(min=0)

    actual = collect_sorted_rows(
        model.predict(table(spark, enumerate(new_texts))),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [row[1] for row in actual] == [
        model.languages[i] for i in scores.argmax(axis=1)
    ]
    assert [row[2] for row in actual] == pytest.approx(
        scores.max(1) / scores.sum(1), abs=1e-3
    )


def test_edge_case_rows(shuffling_spark):
    invalid_rows = [
        (1, None, "xx"),
        (2, "", "xx"),
        (3, "12 ?!", "xx"),
        (None, "ka ki", None),
    ]
    rows = make_training_rows() + invalid_rows + [(4, "ka ki lo", "ka")] * 50
    model = fit_language_model(
        table(shuffling_spark, rows, LABELLED_SCHEMA), KernelRidge(n_landmarks=12)
    )
    assert (sorted(model.languages), len(model.landmarks)) == (sorted(SYLLABLES), 12)
    assert model.languages[0] == "ka"

    expected = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ?! 🎬", "und"),
        (4, "AKIK OLUM", "ak"),
        (4, "AKIK OLUM", "ak"),
        (5, "." * 600_000 + generate_utterance("zh", 77), "zh"),
        (None, "lomu kaki", "ka"),
    ]
    documents = table(
        shuffling_spark, expected, "doc_id bigint, body string, score string"
    )
    predictions = model.predict(documents, text_column="body")
    assert collect_sorted_rows(predictions, "doc_id", "body", "lang_pred") == expected
    for language, score in collect_sorted_rows(predictions, "lang_pred", "score"):
        assert score == 0 if language == "und" else 0.5 < score <= 1


def test_training_sample_is_bounded_and_independent_of_partitioning_and_duplicates(
    spark,
):
    rows = make_training_rows(300)
    settings = KernelRidge(max_texts=30, landmark_chars=20)
    baseline = fit_language_model(table(spark, rows, LABELLED_SCHEMA), settings)
    refitted = fit_language_model(
        table(spark, rows[::-1] * 2, LABELLED_SCHEMA).repartition(5), settings
    )
    assert len(baseline.landmarks) == 90 and max(map(len, baseline.landmarks)) == 20
    assert baseline.landmarks == refitted.landmarks and np.array_equal(
        baseline.weights, refitted.weights
    )
    with pytest.raises(ValueError, match="landmarks"):
        fit_language_model(
            table(spark, rows, LABELLED_SCHEMA), KernelRidge(n_landmarks=2)
        )


def test_predicts_undetermined_when_training_set_is_empty(spark):
    model = fit_language_model(table(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_rows(
        model.predict(table(spark, [(1, "ka")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.predict(table(spark, [])).count() == 0


def test_job_is_accurate_on_holdout_without_label_leakage(spark, tmp_path):
    labels = dict(
        to_sorted_tuples(
            read_sample_table("documents", "sf0.01").select(["doc_id", "lang"])
        )
    )
    predictions = to_sorted_tuples(
        jobs.document_languages(spark, sample_data_dir("sf0.01"))
    )
    holdout_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    assert [row[:2] for row in predictions] == [
        (doc_id, doc_id in holdout_ids) for doc_id in labels
    ]
    assert np.mean([labels[row[0]] == row[2] for row in predictions if row[1]]) > 0.98

    documents = jobs.read_corpus_table(spark, sample_data_dir("sf0.01"), "documents")
    masked_lang = when(col("doc_id").isin(holdout_ids), "xx").otherwise(col("lang"))
    documents.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        to_sorted_tuples(jobs.document_languages(spark, str(tmp_path))) == predictions
    )


def test_saved_model_round_trips_and_reports_per_language_metrics(spark, folder):
    fitted = fit_language_model(table(spark, make_training_rows(), LABELLED_SCHEMA))
    fitted.save(folder)
    loaded = LanguageModel.load(folder)
    assert (loaded.languages, loaded.landmarks) == (fitted.languages, fitted.landmarks)
    assert np.array_equal(loaded.weights, fitted.weights)

    cases = [
        ("ka", "ka"),
        ("ka", "ka"),
        ("ka", "ak"),
        ("ak", "ak"),
        ("zh", "xx"),
        ("zh", None),
    ]
    rows = [(1, generate_utterance(lang, 60), label) for lang, label in cases] + [
        (2, None, "ka")
    ]
    assert to_sorted_tuples(loaded.evaluate(table(spark, rows, LABELLED_SCHEMA))) == [
        ("ak", 2, 1, 1, 1.0, 0.5),
        ("ka", 3, 3, 2, 2 / 3, 2 / 3),
        ("und", 0, 1, 0, 0.0, None),
        ("xx", 1, 0, 0, None, 0.0),
        ("zh", 0, 1, 0, 0.0, None),
    ]
    assert not loaded.evaluate(table(spark, [], LABELLED_SCHEMA)).count()


def test_job_classifies_unlabelled_texts_with_saved_model(spark, folder, tmp_path):
    first = jobs.document_languages(
        spark, sample_data_dir("sf0.001"), model_dir=folder.path
    )
    documents = jobs.read_corpus_table(spark, sample_data_dir("sf0.001"), "documents")
    documents.select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    second = jobs.document_languages(spark, str(tmp_path), model_dir=folder.path)
    assert to_sorted_tuples(second) == to_sorted_tuples(first)
