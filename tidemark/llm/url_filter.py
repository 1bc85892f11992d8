"""URL filtering with allow/block rules and a gradient-boosted tree classifier as the fallback."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# The suffix types that are target-encoded.
SUFFIXES = ("top_level", "domain", "extension")
FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
PRIOR_URLS = 10


class Rule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule's host and path, e.g. ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier based on lexical features and suffix statistics from labelled URLs.

    If the training set is empty or has a single class, ``trees`` is None and every URL gets the
    probability ``block_share``.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_share: float

    def judge(
        self,
        pages: DataFrame,
        rules: Sequence[Rule] = (),
        threshold: float = 0.5,
        key: str = "page_id",
    ) -> DataFrame:
        """Classify each row's ``url`` as allowed or blocked.

        Returns ``key``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

        The longest matching rule takes precedence, and block rules win ties. If no rule matches,
        ``rule`` is null and the URL is blocked when its probability is at least ``threshold``. A
        null URL, or one without ``://``, has an empty host and path and falls back to the model.
        """
        urls = _parse_urls(pages, F.col(key).alias("key"))
        if self.trees is None:
            scored = urls.withColumn("block_probability", F.lit(self.block_share))
        else:
            predicted = self.trees.transform(
                _with_features(urls, self.suffixes, self.block_share)
            )
            scored = predicted.withColumn(
                "block_probability", vector_to_array("probability")[1]
            )
        model_verdict = F.when(
            F.col("block_probability") >= threshold, "block"
        ).otherwise("allow")
        return scored.withColumn("fitting", _matching_rule(rules)).select(
            F.col("key").alias(key),
            "host",
            "path",
            "fitting.rule",
            F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
            "block_probability",
        )


def train_url_model(
    labelled: DataFrame, sample_size: int = 20_000, trees: int = 20, max_depth: int = 4
) -> UrlModel:
    """Train a model on a hash-based sample of up to ``sample_size`` distinct URLs.

    Rows with a null ``url`` or ``blocked`` are dropped. A URL with conflicting labels is treated
    as blocked.
    """
    deduplicated = (
        labelled.select("url", F.col("blocked").cast("double"))
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("label"))
    )
    sampled_urls = deduplicated.orderBy(F.xxhash64("url"), "url").limit(sample_size)
    sample = checkpoint(_parse_urls(sampled_urls, F.col("label")))
    block_share = sample.agg(F.avg("label")).first()[0] or 0.0
    suffix_stats = checkpoint(_suffix_statistics(sample))
    if block_share in (0, 1):
        return UrlModel(None, suffix_stats, block_share)
    examples = checkpoint(
        _with_features(sample, suffix_stats, block_share).select("label", "features")
    )
    classifier = GBTClassifier(maxIter=trees, maxDepth=max_depth, stepSize=0.3, seed=0)
    return UrlModel(classifier.fit(examples), suffix_stats, block_share)


def lexical_features() -> dict[str, Column]:
    """Return lexical feature expressions over the ``url``, ``host`` and ``path`` columns."""
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_depth": _count(host, "[^.]+"),
        "path_depth": _count(path, "[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphens": _count(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": _count(query, "[^&]+"),
        "query_length": F.length(query),
    }


def _parse_urls(pages: DataFrame, passthrough: Column) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    host_lower = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return pages.select(
        passthrough, url.alias("url"), host_lower.alias("host"), path.alias("path")
    )


def _matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = (
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _suffix_hash(kind: str) -> Column:
    """Hash the top-level domain, the domain (last two host labels) or the file extension."""
    file = F.substring_index("path", "/", -1)
    extension = F.when(
        file.contains("."), F.concat(F.lit("."), F.substring_index(file, ".", -1))
    )
    suffix_by_kind = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": extension.otherwise(""),
    }
    return F.xxhash64(F.lit(kind), suffix_by_kind[kind])


def _fold_id() -> Column:
    return F.pmod(F.hash("url"), F.lit(FOLDS))


def _suffix_statistics(sample: DataFrame) -> DataFrame:
    """Compute out-of-fold ``seen`` and ``blocked`` URL counts per ``suffix`` and ``fold``.

    Excluding a URL's own fold prevents its label from leaking into its features.
    """
    out_of_fold = (
        sample.select(
            F.explode(F.array(*map(_suffix_hash, SUFFIXES))).alias("suffix"),
            "url",
            "label",
        )
        .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))))
        .filter(F.col("fold") != _fold_id())
    )
    return out_of_fold.groupBy("suffix", "fold").agg(
        F.count("*").alias("seen"), F.sum("label").alias("blocked")
    )


def _with_features(
    urls: DataFrame, suffix_stats: DataFrame, block_share: float
) -> DataFrame:
    seen, blocked = (F.coalesce(name, F.lit(0)) for name in ("seen", "blocked"))
    smoothed_rate = (blocked + PRIOR_URLS * block_share) / (seen + PRIOR_URLS)
    encoded = urls.withColumn("fold", _fold_id())
    for kind in SUFFIXES:
        encoded = (
            # Safe to broadcast: four numeric columns and at most FOLDS rows per sampled suffix.
            encoded.withColumn("suffix", _suffix_hash(kind))
            .join(F.broadcast(suffix_stats), ["suffix", "fold"], "left")
            .withColumn(kind, F.array(seen, smoothed_rate))
            .drop("suffix", "seen", "blocked")
        )
    lexical = F.array(*lexical_features().values()).cast("array<double>")
    features = array_to_vector(F.concat(lexical, *SUFFIXES))
    return encoded.select(*urls.columns, features.alias("features"))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return _count(text, pattern) / F.greatest(F.length(text), F.lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(text, char)) / F.length(text)
        return acc - probability * F.log2(probability)

    distinct_chars = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    return F.aggregate(distinct_chars, F.lit(0.0), add_entropy_term)
