"""Audit how many documents each filter removes under every possible filter order.

The texts are scanned once to compute each document's bitmask of failed filters. Documents with the
same mask behave identically in any order, so they are aggregated into one group. Each group is then
evaluated against all permutations, and the resulting arrays are summed element-wise per ``part``.
The work that scales with corpus size is therefore independent of the number of permutations.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.llm.rows import doc_id, text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Seven filters give 5,040 permutations and 35,280 steps, which still fit in a small array.
MAX_FILTERS = 7
STEP_COUNTS = ("kept", "removed", "redundant", "unique_fails")


@dataclass(frozen=True)
class QualityFilters:
    """Thresholds for five common quality filters, reported by ``failures`` as columns A to E."""

    min_words: int = 200
    min_distinct_percent: int = 50
    max_capital_percent: int = 3
    forbidden: str = "[#$%&*|]"

    def failures(self, documents: DataFrame, part: str = "lang") -> DataFrame:
        """Return each row's ``doc_id``, ``part``, and whether its full text fails each filter.

        A: too few words. B: too few distinct words. C: too high a fraction of A-Z code points.
        D: matches the ``forbidden`` pattern. E: byte-for-byte duplicate of a row with a smaller id,
        in any part. A null text or part is treated as empty. Null ids are neither smaller nor
        larger than other ids, and all rows sharing the smallest id for their text pass E. Each text
        is processed in full by the task that reads it, however long it is.
        """
        text_col = F.col("text")
        n_words = F.size("words").cast("long")
        n_capitals = F.regexp_count(text_col, F.lit("[A-Z]")).cast("long")
        texts = documents.select(
            doc_id(),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(F.coalesce(text_col.cast("string"), F.lit("")), 256)).alias(
                "digest"
            ),
            text(),
        )
        flagged_docs = checkpoint(
            texts.withColumn(
                "words", F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0)
            )
            .withColumn("n_distinct", F.size(F.array_distinct("words")).cast("long"))
            .withColumns(
                {
                    "A": n_words < self.min_words,
                    "B": 100 * F.col("n_distinct")
                    < self.min_distinct_percent * n_words,
                    "C": 100 * n_capitals
                    > self.max_capital_percent * _count_code_points(text_col),
                    "D": text_col.rlike(self.forbidden),
                }
            )
            .drop("text", "words", "n_distinct")
        )
        id_ranges = flagged_docs.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
        )
        duplicate_groups = checkpoint(
            id_ranges.filter("first_id < last_id").drop("last_id")
        )
        return (
            LookupJoin(duplicate_groups, ["digest"])
            .join(flagged_docs, spread_by="doc_id", how="left")
            .withColumn("E", (F.col("first_id") < F.col("doc_id")).eqNullSafe(True))
            .drop("digest", "first_id")
        )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``good`` and ``toxic`` flags, each true if any label for the row's ``doc_id`` sets it."""
    label_flags = (
        labels.groupBy(doc_id())
        .agg(
            F.bool_or(F.col("quality") == 1).alias("good"),
            F.bool_or(F.col("toxic") == 1).alias("toxic"),
        )
        .filter("doc_id IS NOT NULL AND (good OR toxic)")
    )
    salted = df.drop("good", "toxic").withColumn("_row", F.xxhash64(F.struct("*")))
    labelled = LookupJoin(checkpoint(label_flags), ["doc_id"]).join(
        salted, "_row", how="left"
    )
    return labelled.drop("_row").fillna(False, ["good", "toxic"])


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row of counts per ``part``, ``filter_order`` and ``step``, including zero counts.

    ``failures`` maps filter names to failure conditions, and ``filter_order`` joins the names with
    ``separator``. Within a part, ``removed`` and ``kept`` count the rows that the step's ``filter``
    drops and retains. ``redundant`` counts rows that fail it but were removed earlier, and
    ``unique_fails`` counts rows that fail only this filter. ``shapley`` is the filter's ``removed``
    count summed over all orders; divide by the number of orders to get its Shapley value.
    ``losses`` maps extra column names to conditions, each counting the removed rows that match.

    Null conditions are treated as false, duplicate rows are all counted, and empty input has no
    parts and so returns no rows. Other columns are ignored, regardless of their names.
    """
    if not 1 <= len(failures) <= MAX_FILTERS:
        raise ValueError(
            f"an audit takes 1 to {MAX_FILTERS} filters, not {len(failures)}"
        )
    names, losses = list(failures), losses or {}
    metrics = (*STEP_COUNTS, *losses)
    zero_counts = F.struct(*(F.lit(0).cast("long").alias(metric) for metric in metrics))
    n_steps = math.factorial(len(names)) * len(names)

    def add(left: Column, right: Column) -> Column:
        return F.struct(
            *((left[metric] + right[metric]).alias(metric) for metric in metrics)
        )

    # The collected list is bounded: each part has at most one entry per mask.
    totals = F.aggregate(
        F.collect_list("cell"),
        F.array_repeat(zero_counts, n_steps),
        lambda acc, group: F.zip_with(
            acc, _step_contributions(group, len(names), list(losses)), add
        ),
    )
    filter_order = F.transform(
        _filter_permutations(len(names))[(F.col("place") / len(names)).cast("int")],
        lambda filter_idx: F.lit(names)[filter_idx],
    )
    return (
        _count_by_failure_mask(df, list(failures.values()), part, list(losses.values()))
        .groupBy("part")
        .agg(totals.alias("totals"))
        .select("part", F.posexplode("totals").alias("place", "counts"))
        .select(
            "part",
            F.array_join(filter_order, separator).alias("filter_order"),
            (F.col("place") % len(names) + 1).alias("step"),
            "counts.*",
            filter_order[F.col("place") % len(names)].alias("filter"),
        )
        .withColumn(
            "shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))
        )
        .select("part", "filter_order", "step", *metrics, "shapley", "filter")
    )


def _count_by_failure_mask(
    df: DataFrame, failures: Sequence[Column], part: Column, losses: Sequence[Column]
) -> DataFrame:
    """Count all ``rows`` and those matching each loss condition, per part and failure ``mask``."""
    mask = sum(
        F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures)
    )
    loss_counts = F.array(*map(F.count_if, losses)).cast("array<long>")
    return (
        df.groupBy(part.alias("part"), mask.alias("mask"))
        .agg(F.count("*").alias("rows"), loss_counts.alias("losses"))
        .select("part", F.struct("mask", "rows", "losses").alias("cell"))
    )


def _filter_permutations(n_filters: int) -> Column:
    """Return all permutations of the filter indices as a single literal sent to every task."""
    return F.from_json(
        F.lit(json.dumps(list(permutations(range(n_filters))))), "array<array<int>>"
    )


def _step_contributions(group: Column, n_filters: int, losses: Sequence[str]) -> Column:
    """Compute one mask group's contribution to the counts at every step of every filter order."""

    def apply_filter(acc: Column, filter_idx: Column) -> Column:
        retained = acc["alive"]
        fails = F.bit_get(group["mask"], filter_idx) == 1
        outcomes = {
            "kept": (retained & ~fails, group["rows"]),
            "removed": (retained & fails, group["rows"]),
            "redundant": (~retained & fails, group["rows"]),
            "unique_fails": (fails & (F.bit_count(group["mask"]) == 1), group["rows"]),
        } | {
            name: (retained & fails, group["losses"][i])
            for i, name in enumerate(losses)
        }
        step_counts = (
            F.when(condition, weight).otherwise(0).alias(name)
            for name, (condition, weight) in outcomes.items()
        )
        steps = F.array_append(acc["steps"], F.struct(*step_counts))
        return F.struct((retained & ~fails).alias("alive"), steps.alias("steps"))

    fields = ", ".join(f"`{metric}` long" for metric in (*STEP_COUNTS, *losses))
    empty_steps = F.array().cast(f"array<struct<{fields}>>")
    initial = F.struct(F.lit(True).alias("alive"), empty_steps.alias("steps"))
    return F.flatten(
        F.transform(
            _filter_permutations(n_filters),
            lambda order: F.aggregate(order, initial, apply_filter)["steps"],
        )
    )


def _count_code_points(text_col: Column) -> Column:
    return F.length(text_col).cast("long")
