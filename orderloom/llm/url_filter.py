"""Allow or block URLs: listed rules first, then a classifier trained on labelled URLs.

The classifier is a logistic regression on hashed character n-grams of host and
path. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = 2**12
GRAM_SIZES = (3, 4, 5)
LABELLED_URLS = 5000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return host & F.col("path").startswith(self.path)


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return urls.withColumn("host", F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1))


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``rule`` and its verdict ``ruled``: of the rules that fit, the longest; else NULL."""
    first = sorted(rules, key=lambda r: (-len(r.name), r.name))
    nothing = F.lit(None).cast("string")
    return urls.withColumns({
        "rule": F.coalesce(*[F.when(r.fits(), F.lit(r.name)) for r in first], nothing),
        "ruled": F.coalesce(*[F.when(r.fits(), F.lit(r.verdict)) for r in first], nothing),
    })


def _with_grams(urls: DataFrame) -> DataFrame:
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    grams = [
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1))),
                    lambda i, size=size: F.substr(text, i, F.lit(size)))
        for size in GRAM_SIZES
    ]
    return urls.withColumn("_grams", F.concat(*grams))


def url_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Train on a small table of ``host``, ``path`` and ``label`` (1 to block, 0 to allow).

    None if the table is empty.
    """
    if labelled.isEmpty():
        return None
    hashed = HashingTF(numFeatures=FEATURES, inputCol="_grams", outputCol="_features")
    rows = hashed.transform(_with_grams(labelled).withColumn("label", F.col("label").cast("double")))
    regression = LogisticRegression(
        featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_blocked",
        family="binomial", regParam=0.001, maxIter=30)
    return PipelineModel([hashed, regression.fit(rows)])


def judge_urls(urls: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with a ``url``.

    A URL that no rule fits gets the classifier's verdict. ``labelled`` holds its
    training rows, ``url`` and ``label``; without it, the URLs that rules decide
    serve, up to LABELLED_URLS distinct ones chosen by hash. With nothing to learn
    from, such URLs are allowed. A missing URL, or one without ``://``, has an
    empty host and path and is judged like any other; columns named like the
    results are replaced, and repeated rows stay repeated.
    """
    ruled = with_rule(with_host_and_path(urls), rules)
    if labelled is None:
        decided = ruled.where("ruled IS NOT NULL").select(
            "host", "path", (F.col("ruled") == BLOCK).cast("int").alias("label")).distinct()
        examples = decided.orderBy(F.xxhash64("host", "path")).limit(LABELLED_URLS)
    else:
        examples = with_host_and_path(labelled)
    model = url_classifier(examples)
    if model is None:
        return ruled.withColumn("verdict", F.coalesce("ruled", F.lit(ALLOW))).drop("ruled")
    judged = model.transform(_with_grams(ruled))
    guess = F.when(F.col("_blocked") == 1, BLOCK).otherwise(ALLOW)
    return judged.withColumn("verdict", F.coalesce("ruled", guess)).drop(
        "ruled", "_grams", "_features", "_probability", "_raw", "_blocked")
