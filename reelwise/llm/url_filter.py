"""Allow or block pages by URL using explicit rules, falling back to a trained model."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    translate,
    when,
)

from reelwise.llm.columns import pack_columns, make_struct, unpack_columns
from reelwise.llm.url_model import UrlModel, fit_url_model
from reelwise.operators.lookups import Dimension, FactTable, lookup
from reelwise.sources.folders import ScratchStorage, materialize, write_with_metrics

HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    model: UrlModel | None = None,
    *,
    url_column: str = "url",
    max_reject_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``reject_probability``.

    The longest matching rule applies, with ties going to the first listed. An unmatched URL is
    blocked if its reject probability exceeds ``max_reject_probability``. If no ``model`` is given,
    one is trained on the URLs labelled by the rules, so unmatched URLs are classified by similarity.

    Pass a large blocklist as a DataFrame with the fields of ``UrlRule`` to apply it with a join.
    Its rows are unordered, so ``block`` wins ties between rules of equal length. Rules with a null
    field are ignored.

    The host follows the first ``://`` and has its ASCII letters lowercased. A URL without ``://``
    has an empty host and path, and a null URL is treated as an empty string. URLs are never
    truncated for scoring, duplicate rows get the same result, and empty input returns no rows.
    """
    url = coalesce(col(url_column).cast("string"), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    urls = pack_columns(pages, url=url, host=host, path=path)
    if isinstance(rules, DataFrame):
        urls = lookup(urls, _join_rules(urls, rules), "host", "path")
    else:
        urls = urls.withColumn("ruling", _match_rules(rules))
    if model is None:
        model = fit_url_model(
            urls.withColumn("rejected", col("ruling.verdict") == "block")
        )

    scores = model.score(urls.groupBy("url").count())
    probability = model.reject_probability(col("log_ratio"))
    predicted_verdict = when(probability > max_reject_probability, "block").otherwise(
        "allow"
    )
    return unpack_columns(
        FactTable(urls).lookup(Dimension(scores, ["url"], counts="count")),
        pages,
        "host",
        "path",
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", predicted_verdict),
        log_ratio=col("log_ratio"),
        reject_probability=probability,
    )


def _match_rules(rules: Sequence[UrlRule]) -> Column:
    matches = (
        when(
            rule.fits(col("host"), col("path")),
            make_struct(rule=lit(rule.name), verdict=lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching rule as ``ruling`` for each matched ``host`` and ``path``.

    The join keys are the host's domain suffixes and the path's prefixes, taken only at the lengths
    used by that suffix's rules. The cost per URL therefore depends on the URL's length, not on the
    number of rules for its host.
    """
    rules = rules.selectExpr("host AS suffix", "path AS prefix", "verdict").dropna()
    with ScratchStorage() as scratch:
        rules, metrics = write_with_metrics(
            scratch.store,
            rules.groupBy("suffix", "prefix").agg(F.max("verdict").alias("verdict")),
            n_labels=F.max(size(split("suffix", r"\."))),
        )
        prefix_lengths = rules.groupBy("suffix").agg(
            collect_set(length("prefix")).alias("lengths")
        )
        depths = f"sequence(1, {metrics['n_labels'] or 1})"
        suffixes = expr(f"transform({depths}, n -> substring_index(host, '.', -n))")
        prefixes = transform("lengths", lambda n: left("path", n))

        candidates = scratch.store(urls.select("host", "path").distinct())
        candidates = candidates.withColumn("suffix", explode(array_distinct(suffixes)))
        candidates = lookup(
            candidates, scratch.store(prefix_lengths), "suffix", how="inner"
        )
        candidates = candidates.withColumn(
            "prefix", explode(array_distinct(prefixes))
        ).drop("lengths")
        matches = lookup(candidates, rules, "suffix", "prefix", how="inner")
        rule_name = concat("suffix", "prefix")
        longest_match = F.max(
            make_struct(
                length=length(rule_name), verdict=col("verdict"), rule=rule_name
            )
        )
        return materialize(
            matches.groupBy("host", "path").agg(longest_match.alias("ruling"))
        )
