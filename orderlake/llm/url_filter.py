"""URL filtering: host and path rules first, a classifier on character n-grams for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path, fitted to
a small table of labelled URLs. Everything is DataFrame functions and Spark ML, inside the JVM.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.url_labels import labelled_urls
from orderlake.session import fresh_path

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """A verdict for a host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none fits."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fitting = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in ordered
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def character_ngrams(text: Column, lengths: Sequence[int]) -> Column:
    """All runs of ``n`` characters for each of the lengths, with the ends marked by ``^`` and ``$``."""
    chars = F.concat(F.array(F.lit("^")), F.filter(F.split(text, ""), lambda c: c != ""), F.array(F.lit("$")))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(chars) - (n - 1))
        found = F.transform(starts, lambda i: F.array_join(F.slice(chars, i, n), ""))
        return F.when(F.size(chars) >= n, found).otherwise(F.array().cast("array<string>"))

    return F.concat(*map(runs, lengths))


def _without_summary(model: LogisticRegressionModel, spark: SparkSession) -> LogisticRegressionModel:
    """The model, written and read again, without its training summary.

    The summary refers to the session. Tasks can't take that along once the session has observed a query.
    """
    path = fresh_path(spark, "url-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def classify_urls(
    urls: DataFrame,
    labelled: DataFrame,
    lengths: Sequence[int] = (3, 4),
    buckets: int = 1 << 16,
    regularisation: float = 1e-3,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (probability of ``block``) and ``learned_verdict`` to ``urls``.

    ``urls`` has ``host`` and ``path``; ``labelled`` has them too, and ``blocked`` (0 or 1), and is
    small enough to fit a model on. With no labels every URL is allowed, with one kind of label all
    get that one, since there is nothing to tell apart.
    """
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets)
    grams = character_ngrams(F.concat_ws("", "host", "path"), lengths)
    kinds = [row[0] for row in labelled.select("blocked").distinct().collect()]
    if len(kinds) < 2:
        scored = urls.withColumn("score", F.lit(float(kinds[0]) if kinds else 0.0))
    else:
        features = hashing.transform(labelled.select(F.col("blocked").cast("double").alias("label"), grams.alias("_grams")))
        model = LogisticRegression(
            featuresCol="_features", regParam=regularisation, maxIter=50, probabilityCol="_probability",
            rawPredictionCol="_raw", predictionCol="_prediction",
        ).fit(features.select("label", "_features"))
        scored = (
            _without_summary(model, urls.sparkSession).transform(hashing.transform(urls.withColumn("_grams", grams)))
            .withColumn("score", vector_to_array("_probability")[1])
            .drop("_grams", "_features", "_raw", "_probability", "_prediction")
        )
    return scored.withColumn("learned_verdict", F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW))


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Judge every page's ``url``: ``page_id, host, path, rule, verdict, score``, one row per page.

    A rule decides where one fits. The other pages get the verdict of a classifier that has learned
    from ``labelled`` (``host, path, blocked``), by default the table in ``url_labels``. Neither the
    rules nor the pages have a part in what it learns. A null or malformed URL has an empty host and
    path and is judged like any other.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules))
    labelled = labelled_urls(pages.sparkSession) if labelled is None else labelled
    return classify_urls(judged, labelled).select(
        "page_id",
        "host",
        "path",
        F.col("_rule.rule").alias("rule"),
        F.coalesce(F.col("_rule.verdict"), F.col("learned_verdict")).alias("verdict"),
        "score",
    )
