"""Batch processing of requests that may contain duplicates or have very large result sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.distributed.checkpoints import checkpoint
from tidemark.distributed.joins import LookupJoin
from tidemark.distributed.ordering import PLACE, Order, sliced, spans

UNLIMITED = 2**63 - 1
PAGE_BITS = 5
BAND_BITS = 8


class DistinctRequests:
    """Deduplicate a table of requests so that each distinct query is evaluated once.

    Requests with the same ``keys`` share a query, and each gets the first ``limit`` rows of its
    result. ``distinct`` holds the keys, a query ID (``question``) and the maximum limit
    (``wanted``). The caller finds the matching rows once per query and passes them to ``answer``.
    """

    def __init__(
        self,
        requests: DataFrame,
        id_col: str,
        keys: Sequence[str],
        limit: Column | None = None,
    ) -> None:
        self._id = id_col
        self._keys = list(keys)
        limit = F.lit(UNLIMITED) if limit is None else limit
        self._requests = requests.select(id_col, *keys, limit.alias("limit"))
        self.distinct = checkpoint(
            self._requests.groupBy(*keys).agg(
                F.min(id_col).alias("question"), F.max("limit").alias("wanted")
            )
        )

    def answer(self, matches: DataFrame, order: Order) -> DataFrame:
        """Join each request to its query's ``matches``, with a 1-based ``ordinal`` in ``order``.

        The matches are sorted globally once. Each request maps to a few row ID ranges, which are
        joined by page, so no task holds an entire result set and no request is paired with rows
        beyond its limit. Hot pages are replicated across tasks.
        """
        # Range partitioning reads its input twice, and computing the matches scans the history.
        sliced_df = sliced(checkpoint(matches), ["question"], order)
        paged_df = sliced_df.withColumn("page", F.shiftright(PLACE, PAGE_BITS))
        ordinal = F.col("rows_before") + F.col(PLACE) - F.col("first_place") + 1
        return (
            LookupJoin(paged_df, ["page"])
            .join_shuffled(self._claims(sliced_df), spread_by=self._id)
            .filter(F.col(PLACE).between(F.col("first_place"), F.col("last_place")))
            .select(
                self._id, ordinal.alias("ordinal"), *matches.drop("question").columns
            )
        )

    def _claims(self, sliced_df: DataFrame) -> DataFrame:
        """Return one row per request and page that holds part of the request's result.

        Requests are joined to spans on a logarithmic band, so a request with a small limit skips
        the many later spans of a large result set.
        """
        result_spans = (
            spans(sliced_df, ["question"])
            .join(self.distinct, "question")
            .withColumn("band", _band(F.col("rows_before") + 1))
        )
        bands = F.sequence(F.lit(0), _band(F.col("limit")))
        rows_to_take = F.least(F.col("rows"), F.col("limit") - F.col("rows_before"))
        pages = F.sequence(
            *(F.shiftright(bound, PAGE_BITS) for bound in ("first_place", "last_place"))
        )
        return (
            LookupJoin(checkpoint(result_spans), [*self._keys, "band"])
            .join(
                self._requests.withColumn("band", F.explode(bands)), spread_by=self._id
            )
            .filter(rows_to_take > 0)
            .withColumn("last_place", F.col("first_place") + rows_to_take - 1)
            .select(self._id, "rows_before", "first_place", "last_place")
            .withColumn("page", F.explode(pages))
        )


def _band(ordinal: Column) -> Column:
    return F.floor(F.log2(ordinal) / BAND_BITS)
