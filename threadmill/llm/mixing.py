"""Mix sources to target weights by downsampling or upsampling documents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    md5,
    monotonically_increasing_id,
    nvl2,
    regexp_count,
    sequence,
    try_divide,
    try_element_at,
    when,
)

from threadmill.llm.joins import join_lookup, draw, materialize_for_join
from threadmill.operators.ordered import OrderedGroups, running_sum
from threadmill.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count() -> Column:
    """Return the document size: the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Mix:
    """A data mixture that allocates a budget of ``volume`` times the corpus word count across sources.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence of weights is instead assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at ``max_repeats`` times the
    source size, and the excess is redistributed to the other sources by weight.

    A source's sampling rate is its target divided by its size. Each document is emitted floor(rate) times, plus
    once more if a hash of ``seed``, ``doc_id`` and ``text`` is below the fractional part of the rate. Sampling is
    therefore deterministic across reruns and across duplicate rows, which are counted separately.

    A null source is treated like any other. Null and empty texts have size 0 and use their source's rate, which is
    0 if the source has no words. Texts are never truncated, and empty input returns no rows. Texts are only
    shuffled when the number of sources is very large.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not self.weights or min(*weights, self.volume, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and no weight, volume or number of repeats below 0."
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy of a document, numbered from 0 in ``copy`` (overwritten if present)."""
        copies_df, lookup_col = self._copies(docs, word_count(), self._draw())
        return copies_df.filter("copy IS NOT NULL").drop(lookup_col)

    def account(self, docs: DataFrame) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``n_copies``.
        """
        columns = (
            word_count().alias("size"),
            self._draw().alias("draw"),
            monotonically_increasing_id().alias("row"),
        )
        doc_stats_df = materialize(docs.select("doc_id", "source", *columns))
        copies_df, lookup_col = self._copies(doc_stats_df, col("size"), col("draw"))
        return (
            copies_df.groupBy(
                "row",
                "doc_id",
                "size",
                f"{lookup_col}.source_size",
                f"{lookup_col}.target",
            )
            .agg(
                expr("sum(nvl2(copy, size, 0)) AS taken"),
                count("copy").alias("n_copies"),
            )
            .drop("row")
        )

    def _draw(self) -> Column:
        return draw(lit(self.seed), "doc_id", "text")

    def _copies(
        self, docs: DataFrame, size: Column, sample_value: Column
    ) -> tuple[DataFrame, str]:
        """Return one row per copy, and the name of the struct column holding the source's size and target.

        A document that is not sampled gets a single row with a null ``copy``.
        """
        sizes_df = materialize(
            docs.groupBy("source").agg(F.sum(size).alias("source_size"))
        )
        join_key = coalesce(md5(col("source").cast("string")), lit(""))
        targets_df = self._with_targets(self._with_weights(sizes_df)).select(
            join_key.alias("key"), "source_size", "target"
        )
        joined_df, lookup_col = join_lookup(
            docs, join_key, materialize_for_join(targets_df, row_bytes=128)
        )
        rate = coalesce(
            try_divide(f"{lookup_col}.target", f"{lookup_col}.source_size"), lit(0.0)
        )
        n_copies = (floor(rate) + (sample_value < rate - floor(rate)).cast("int")).cast(
            "int"
        )
        return (
            joined_df.withColumn(
                "copy",
                explode_outer(when(n_copies > 0, sequence(lit(0), n_copies - 1))),
            ),
            lookup_col,
        )

    def _with_weights(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            by_source = {
                name: float(weight)
                for name, weight in self.weights.items()
                if name is not None
            }
            weight_map = map_from_arrays(
                lit(list(by_source)).cast("array<string>"),
                lit(list(by_source.values())),
            )
            weight = nvl2(
                "source",
                try_element_at(weight_map, "source"),
                lit(float(self.weights.get(None, 0))),
            )
            return sources.withColumn("weight", coalesce(weight, lit(0.0)))
        keyed_df = sources.selectExpr(
            "*", "0 AS corpus", "source IS NULL AS unnamed", "nvl(source, '') AS name"
        )
        ranked_df = OrderedGroups(["corpus"], ["unnamed", "name"], keyed_df).scan(
            keyed_df, position=running_sum("1")
        )
        weights = lit([float(weight) for weight in self.weights])
        return materialize(
            ranked_df.withColumn(
                "weight", weights[((col("position") - 1) % F.size(weights)).cast("int")]
            )
        )

    def _with_targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target`` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
        size = col("source_size")
        weight = col("weight")
        capacity = size * float(self.max_repeats)
        words_per_weight = 0.0
        prev_n_capped = -1
        while True:
            is_capped = capacity <= words_per_weight * weight
            n_capped, remaining_budget, uncapped_weight = sources.agg(
                count_if(is_capped),
                F.sum(size) * float(self.volume)
                - F.sum(when(is_capped, capacity).otherwise(0.0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if n_capped <= prev_n_capped or not uncapped_weight:
                return sources.withColumn(
                    "target", least(capacity, words_per_weight * weight)
                )
            words_per_weight = remaining_budget / uncapped_weight
            prev_n_capped = n_capped
