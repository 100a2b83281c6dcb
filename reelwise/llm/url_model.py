"""Character-level Markov models of accepted and rejected URLs, using only DataFrame operations.

Each class has a variable-order model that predicts a character from the longest sufficiently
frequent context, with Witten-Bell interpolation down to a uniform distribution. A URL's score is
the log-likelihood ratio of the two models, averaged over the predicted characters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    rint,
    sort_array,
    struct,
    var_pop,
    when,
)

from reelwise.llm.columns import hash_bucket
from reelwise.operators.lookups import Dimension, FactTable
from reelwise.sources.folders import ScratchStorage, materialize

CLASSES = ("accepted", "rejected")
START, END = "\x02", "\x03"
ALPHABET_SIZE = 0x110000
# Log-likelihoods are summed as fixed-point integers so the result is independent of row order.
SCORE_UNIT = 1e-6
# Lower bound on the standard deviation of scores, in nats, to handle small calibration sets.
MIN_DEVIATION = 0.01


@dataclass(frozen=True)
class UrlModel:
    """Per-class n-gram and context counts, with a linear calibration from score to log odds."""

    grams: DataFrame
    contexts: DataFrame
    max_order: int
    slope: float = 1.0
    cut: float = 0.0

    def score(self, urls: DataFrame) -> DataFrame:
        """Add ``log_ratio`` to rows with a non-null ``url``. Higher values favour rejection."""
        with ScratchStorage() as scratch:
            indexed = scratch.store(
                urls.withColumn("url_no", monotonically_increasing_id())
            )
            url_ngrams = indexed.select(
                "url_no", _explode_longest_ngrams(self.max_order).alias("longest")
            )
            ngram_counts = scratch.store(url_ngrams.groupBy("longest").count())
            ratios = scratch.store(self._log_ratios(ngram_counts))
            mean_ratios = (
                FactTable(url_ngrams)
                .lookup(Dimension(ratios, ["longest"], counts="count"))
                .groupBy("url_no")
                .agg((F.sum("ratio") * SCORE_UNIT / count("*")).alias("log_ratio"))
            )
            return materialize(indexed.join(mean_ratios, "url_no").drop("url_no"))

    def reject_probability(self, log_ratio: Column) -> Column:
        """Convert a score to the probability of the rejected class, assuming equal class priors."""
        return 1 / (1 + exp(self.slope * (self.cut - log_ratio)))

    def _log_ratios(self, ngram_counts: DataFrame) -> DataFrame:
        """Evaluate both models once per distinct n-gram rather than once per character."""
        suffixes = ngram_counts.withColumn("gram", _explode_suffixes(self.max_order))
        joined = FactTable(suffixes.withColumn("context", _ngram_context())).lookup(
            Dimension(self.grams, ["gram"]), Dimension(self.contexts, ["context"])
        )
        count_columns = [
            f"{name}{suffix}" for name in CLASSES for suffix in ("", "_total", "_kinds")
        ]
        counts_by_order = sort_array(
            collect_list(struct(length("gram"), *count_columns))
        )
        ratio = log(_smoothed_probability("rejected")) - log(
            _smoothed_probability("accepted")
        )
        return (
            joined.fillna(0, count_columns)
            .groupBy("longest", "count")
            .agg(counts_by_order.alias("steps"))
            .select(
                "longest",
                "count",
                rint(ratio / SCORE_UNIT).cast("bigint").alias("ratio"),
            )
        )


def fit_url_model(
    examples: DataFrame,
    *,
    max_order: int = 4,
    min_context_count: int = 3,
    n_folds: int = 5,
) -> UrlModel:
    """Fit a model on the distinct non-null pairs of ``url`` and the boolean label ``rejected``.

    One of ``n_folds`` folds is held out for calibration. Its scores are modelled as two normal
    distributions with a shared variance, so the log odds are linear in the score and zero at the
    midpoint of the class means. If that fold is missing a class or does not separate the classes,
    the raw score is used as the log odds. If the training set is missing a class, every probability
    is 0.5.
    """
    with ScratchStorage() as scratch:
        examples = scratch.store(examples.select("url", "rejected").dropna().distinct())
        is_held_out = hash_bucket("url", lit(n_folds)) == 0
        training = examples.where(~is_held_out)
        ngrams = materialize(_count_ngrams(training, max_order))
        model = UrlModel(
            ngrams, materialize(_count_contexts(ngrams, min_context_count)), max_order
        )
        if not training.agg(F.min("rejected") != F.max("rejected")).first()[0]:
            return replace(model, slope=0.0)
        return _calibrate(model, model.score(examples.where(is_held_out)))


def _calibrate(model: UrlModel, scored: DataFrame) -> UrlModel:
    scores = [
        when(col("rejected") == label, col("log_ratio")) for label in (False, True)
    ]
    accepted_mean, rejected_mean, *variances = scored.agg(
        *map(avg, scores), *map(var_pop, scores)
    ).first()
    if accepted_mean is None or rejected_mean is None or rejected_mean <= accepted_mean:
        return model
    slope = (rejected_mean - accepted_mean) / max(sum(variances) / 2, MIN_DEVIATION**2)
    return replace(
        model, slope=round(slope, 6), cut=round((accepted_mean + rejected_mean) / 2, 9)
    )


def _explode_longest_ngrams(max_order: int) -> Column:
    """Explode the padded ``url`` into ``max_order + 1``-grams, one per character and end marker."""
    padded = concat(lit(START * max_order), lower("url"), lit(END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    )


def _explode_suffixes(max_order: int) -> Column:
    return explode(array(*(right("longest", lit(n + 1)) for n in range(max_order + 1))))


def _ngram_context() -> Column:
    return left("gram", length("gram") - 1)


def _count_ngrams(examples: DataFrame, max_order: int) -> DataFrame:
    label = col("rejected")
    return (
        examples.select(label, _explode_longest_ngrams(max_order).alias("longest"))
        .groupBy("longest")
        .agg(count_if(~label).alias("accepted"), count_if(label).alias("rejected"))
        .withColumn("gram", _explode_suffixes(max_order))
        .groupBy("gram")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )


def _count_contexts(ngrams: DataFrame, min_count: int) -> DataFrame:
    """Count each context's occurrences and distinct next characters per class.

    Totals below ``min_count`` are null, and contexts below it in both classes are dropped.
    """
    totals = {name: F.sum(name) for name in CLASSES}
    return (
        ngrams.groupBy(_ngram_context().alias("context"))
        .agg(
            *(
                when(n >= min_count, n).alias(f"{name}_total")
                for name, n in totals.items()
            ),
            *(count_if(col(name) > 0).alias(f"{name}_kinds") for name in CLASSES),
        )
        .dropna(how="all", subset=[f"{name}_total" for name in CLASSES])
    )


def _smoothed_probability(class_name: str) -> Column:
    def interpolate(lower_order_prob: Column, counts: Column) -> Column:
        total = counts[f"{class_name}_total"]
        n_distinct = counts[f"{class_name}_kinds"]
        interpolated = (counts[class_name] + n_distinct * lower_order_prob) / (
            total + n_distinct
        )
        return when(total > 0, interpolated).otherwise(lower_order_prob)

    return aggregate("steps", lit(1 / ALPHABET_SIZE), interpolate)
