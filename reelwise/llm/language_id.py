"""Language identification using one-vs-rest kernel ridge regression with a string kernel.

The full kernel matrix is never materialized. The Nystrom approximation represents each text by its
kernel values against a small set of landmarks. Tasks accumulate the normal equations, whose size
depends only on the number of landmarks, and the driver solves them. Prediction needs no shuffle:
each batch of texts is evaluated against the landmarks and the result is multiplied by the weights.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
)

from reelwise.llm.columns import (
    ROWS_PER_SLICE,
    pack_columns,
    apply_batch_udf,
    unpack_columns,
    with_struct_fields,
)
from reelwise.llm.string_kernel import LandmarkKernel
from reelwise.session import register_pickle_by_value
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.tables import create_literal_df
from reelwise.sources.versions import VersionStore, get_published_tables

register_pickle_by_value(__name__)

UNDETERMINED = "und"
# Kernel values are summed in fixed point (units of 1/65,536) so the result is order-independent.
FIXED_POINT_SCALE = 1 << 16
# Oversample to compensate for sampling variance and the error of the approximate text counts.
OVERSAMPLING = 1.25
# Thresholds are multiples of 1 / SCORE_STEPS, which bounds the rows sorted per window partition.
SCORE_STEPS = 1024

PARAMETERS_SCHEMA = "languages array<string>, longest_gram int"
LANDMARKS_SCHEMA = "place int, landmark string, weights array<double>"


@dataclass(frozen=True)
class KernelRidge:
    """Hyperparameters for fitting a language identification model.

    Training uses at most ``max_texts`` distinct texts per language, sampled by hash and never
    truncated. ``n_landmarks`` is split evenly across languages. A landmark is a passage of at most
    ``landmark_chars`` characters from a training text, which bounds the model sent to each task.
    """

    longest_gram: int = 4
    n_landmarks: int = 256
    landmark_chars: int = 1000
    penalty: float = 0.01
    max_texts: int = 5000
    seed: int = 0

    def __post_init__(self) -> None:
        counts = (
            self.longest_gram,
            self.n_landmarks,
            self.landmark_chars,
            self.max_texts,
        )
        if min(*counts, self.penalty) <= 0:
            raise ValueError("All settings but the seed must be positive")


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` has one row per landmark and one column per language, most common language first.
    """

    languages: Sequence[str]
    landmarks: Sequence[str]
    weights: np.ndarray
    longest_gram: int

    def predict(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full text.

        The score is the top regression output divided by the sum of all positive outputs. Ties go
        to the more common language. Texts that are null or contain no letters get ``und`` with
        score 0, as do all texts if the model is empty. Duplicate rows are preserved, and empty
        input returns no rows.
        """
        packed = pack_columns(documents, text=_null_if_no_letters(col(text_column)))
        if not self.languages:
            return unpack_columns(
                packed, documents, lang_pred=lit(UNDETERMINED), score=lit(0.0)
            )
        kernel = LandmarkKernel(self.landmarks, self.longest_gram)
        classify = partial(_classify, kernel, self.weights, self.languages)
        prediction = apply_batch_udf(
            classify, "struct<lang_pred: string, score: double>", col("text")
        )
        return unpack_columns(
            with_struct_fields(packed, prediction), documents, "lang_pred", "score"
        )

    def evaluate(
        self,
        documents: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
    ) -> DataFrame:
        """Compare predictions with labels, returning one row per labelled or predicted ``language``.

        Reports ``n_labelled``, ``n_predicted`` and ``n_correct``, plus ``precision`` and ``recall``
        (null if undefined). Unlabelled rows are excluded, and duplicate rows are all counted.
        """
        label = col(language_column).cast("string").alias("label")
        labelled = documents.select(col(text_column).alias("text"), label).dropna(
            subset="label"
        )
        confusion_counts = self.predict(labelled).groupBy("label", "lang_pred").count()
        return (
            confusion_counts.selectExpr(
                "*", "explode(array_distinct(array(label, lang_pred))) AS language"
            )
            .groupBy("language")
            .agg(
                expr("sum(if(language = label, count, 0)) AS n_labelled"),
                expr("sum(if(language = lang_pred, count, 0)) AS n_predicted"),
                expr("sum(if(label = lang_pred, count, 0)) AS n_correct"),
            )
            .withColumn("precision", try_divide("n_correct", "n_predicted"))
            .withColumn("recall", try_divide("n_correct", "n_labelled"))
        )

    def save(self, folder: TableFolder) -> None:
        """Save the model as the folder's next version. Landmarks contain verbatim training text."""
        parameters = [(list(self.languages), self.longest_gram)]
        landmarks = zip(
            range(len(self.landmarks)), self.landmarks, self.weights.tolist()
        )
        VersionStore(folder).write(
            {
                "parameters": create_literal_df(
                    folder.spark, parameters, PARAMETERS_SCHEMA
                ),
                "landmarks": create_literal_df(
                    folder.spark, landmarks, LANDMARKS_SCHEMA
                ),
            }
        )

    @classmethod
    def load(cls, folder: TableFolder) -> LanguageModel:
        """Load the latest model version that ``save`` finished writing."""
        folder = get_published_tables(folder)
        languages, longest_gram = folder.read("parameters", PARAMETERS_SCHEMA).first()
        rows = sorted(folder.read("landmarks", LANDMARKS_SCHEMA).collect())
        weights = np.reshape([row.weights for row in rows], (len(rows), len(languages)))
        return cls(languages, [row.landmark for row in rows], weights, longest_gram)


def fit_language_model(
    documents: DataFrame,
    settings: KernelRidge = KernelRidge(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Fit a language identification model using only the text and language columns.

    Rows with a null language or no letters are dropped, and duplicates count once. If no rows
    remain, the model has no languages. The result is deterministic regardless of partitioning.
    Raises ``ValueError`` if there are more languages than landmarks.
    """
    labelled = documents.select(
        col(language_column).cast("string").alias("language"),
        _null_if_no_letters(col(text_column)).alias("text"),
    ).dropna()
    sampling_hash = shiftrightunsigned(xxhash64(lit(settings.seed), "text"), 1)
    labelled = labelled.withColumn("lot", sampling_hash)
    counts = _count_texts(labelled, settings.n_landmarks)
    if not counts:
        return LanguageModel([], [], np.empty((0, 0)), settings.longest_gram)

    with ScratchStorage() as scratch:
        sample = scratch.store(_sample_texts(labelled, counts, settings.max_texts))
        landmark_texts = _take_lowest_hashes(
            sample, min(settings.n_landmarks // len(counts), settings.max_texts)
        )
        passages = landmark_texts.select(
            "label", "lot", _sample_passage(settings.landmark_chars)
        )
        landmarks = [passage for *_, passage in sorted(passages.collect())]
        kernel = LandmarkKernel(landmarks, settings.longest_gram)
        equations = _normal_equations(
            _take_lowest_hashes(sample, settings.max_texts), kernel, len(counts)
        )
    weights = _solve_ridge(
        kernel(landmarks), equations.reshape(len(landmarks), -1), settings.penalty
    )
    return LanguageModel(list(counts), landmarks, weights, settings.longest_gram)


def compute_score_thresholds(
    predictions: DataFrame, min_precision: float = 0.99, language_column: str = "lang"
) -> DataFrame:
    """Return the lowest ``min_score`` that meets the target precision for each ``lang_pred``.

    Expects predictions on labelled, held-out rows. ``n_kept`` is the number of rows scoring at
    least ``min_score``, and ``precision`` is the fraction of those that are correct. The result
    omits ``und`` and languages that never reach ``min_precision``. Unlabelled rows are excluded,
    duplicates are all counted, and rows with equal scores are kept or dropped together.
    """
    if not 0 <= min_precision <= 1:
        raise ValueError("min_precision must lie between 0 and 1")
    label = col(language_column).cast("string")
    language = col("lang_pred")
    score_bin = (floor(col("score") * SCORE_STEPS) / SCORE_STEPS).alias("min_score")
    score_window = Window.partitionBy(language).orderBy(desc("min_score"))
    n_kept, n_correct = (F.sum(name).over(score_window) for name in ("n", "n_right"))
    return (
        predictions.where(label.isNotNull() & (language != UNDETERMINED))
        .groupBy(language, score_bin)
        .agg(count("*").alias("n"), count_if(label == language).alias("n_right"))
        .withColumns({"n_kept": n_kept, "precision": n_correct / n_kept})
        .where(col("precision") >= min_precision)
        .groupBy(language)
        .agg(F.min(struct("min_score", "n_kept", "precision")).alias("lowest"))
        .select(language, "lowest.*")
    )


def _null_if_no_letters(text: Column) -> Column:
    """Return the text as valid UTF-8 if it contains a Unicode letter, otherwise null."""
    text = text.cast("string")
    return when(text.rlike(r"\p{L}"), make_valid_utf8(text))


def _count_texts(labelled: DataFrame, max_languages: int) -> dict[str, int]:
    """Return the approximate distinct text count per language, in descending order."""
    counts = labelled.groupBy("language").agg(approx_count_distinct("lot").alias("n"))
    rows = counts.orderBy(desc("n"), "language").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(
            f"{max_languages} landmarks are too few for one in every language"
        )
    return dict(rows)


def _sample_texts(
    labelled: DataFrame, counts: dict[str, int], target_size: int
) -> DataFrame:
    """Slightly oversample distinct texts per language, with the language index as ``label``."""
    label = (array_position(lit(list(counts)), col("language")) - 1).cast("int")
    sample_size = OVERSAMPLING * target_size + 50
    fraction = lit([sample_size / n_texts for n_texts in counts.values()])[col("label")]
    return (
        labelled.select(label.alias("label"), "lot", "text")
        .where(col("lot") / 2.0**63 <= fraction)
        .dropDuplicates(["label", "lot"])
    )


def _take_lowest_hashes(sample: DataFrame, n_texts: int) -> DataFrame:
    """Keep the ``n_texts`` rows with the lowest hash (``lot``) per label, sorting only hashes."""
    rank = row_number().over(Window.partitionBy("label").orderBy("lot"))
    lowest_hashes = sample.select("label", "lot", rank.alias("rank")).where(
        col("rank") <= n_texts
    )
    cutoffs = [
        cutoff
        for _, cutoff in sorted(lowest_hashes.groupBy("label").max("lot").collect())
    ]
    return sample.where(col("lot") <= lit(cutoffs)[col("label")])


def _sample_passage(n_chars: int) -> Column:
    n_offsets = greatest(length("text") - n_chars + 1, lit(1))
    return substring("text", (col("lot") % n_offsets + 1).cast("int"), n_chars)


def _normal_equations(
    sample: DataFrame, kernel: LandmarkKernel, n_labels: int
) -> np.ndarray:
    """Compute ``K'[K Y]``, flattened, for kernel features K and one-hot targets Y."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_SLICE):
                rows = batch.slice(start, ROWS_PER_SLICE)
                features = np.rint(FIXED_POINT_SCALE * kernel(rows["text"].to_pylist()))
                targets = FIXED_POINT_SCALE * np.eye(n_labels)[rows["label"].to_numpy()]
                product = (features.T @ np.hstack([features, targets])).astype(np.int64)
                sums = product if sums is None else sums + product
        if sums is not None:
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = sample.select("label", "text").mapInArrow(
        sum_partition, "cell bigint, value bigint"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return totals["value"].to_numpy() / FIXED_POINT_SCALE**2


def _solve_ridge(
    landmark_gram: np.ndarray, equations: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve ridge regression in an orthonormal basis of the landmarks' span.

    This keeps duplicate landmarks from making the system singular.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_gram)
    is_nonzero = eigenvalues > eigenvalues[-1] * 1e-8
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    feature_gram, rhs = np.hsplit(equations, [len(equations)])
    lhs = basis.T @ feature_gram @ basis + penalty * np.eye(is_nonzero.sum())
    return basis @ np.linalg.solve(lhs, basis.T @ rhs)


def _classify(
    kernel: LandmarkKernel,
    weights: np.ndarray,
    languages: Sequence[str],
    texts: list[str | None],
) -> list[tuple[str, float]]:
    outputs = kernel([text for text in texts if text is not None]) @ weights
    clipped = outputs.clip(min=0)
    scores = clipped.max(axis=1) / clipped.sum(axis=1).clip(min=np.finfo(float).tiny)
    # Round the scores because the last digits of a matrix product depend on the row's batch.
    predictions = zip(
        (languages[i] for i in outputs.argmax(axis=1)), scores.round(9).tolist()
    )
    return [
        (UNDETERMINED, 0.0) if text is None else next(predictions) for text in texts
    ]
