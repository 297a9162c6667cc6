"""Sample a mix of sources with an exact word budget for each source.

Documents in each source are ordered by a pseudorandom hash key. A source is repeated for as many
full epochs as its budget allows, and the remainder is filled from the start of that order. Finding
the cutoff needs a prefix sum of document sizes, so each source is sorted in multiple key ranges.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.llm.frames import (
    prefix_sums,
    range_offsets,
    tie_break_columns,
    shuffle_partitions,
    row_struct,
    unpack_with_text,
)
from meterflow.llm.words import first_words, word_count
from meterflow.runtime import create_local_df

Source = str | None


def allocate_targets(
    total: int,
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    max_epochs: float,
) -> dict[Source, float]:
    """Allocate `total` across sources by weight, capping each at `max_epochs` times its size.

    Any excess is redistributed among the other sources by weight. A source without a weight gets a
    target of 0. If every source reaches its cap, the targets can sum to less than `total`.
    """
    if total < 0 or max_epochs < 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("the total, the epochs and the weights cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_words = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        share = remaining_words * active_weights[source] / remaining_weight
        target = min(share, Fraction(max_epochs) * sizes[source])
        targets[source] = float(target)
        remaining_words -= target
        remaining_weight -= active_weights[source]
    return targets


class SourceMixer:
    """Computes a corpus's source sizes once, then samples any number of mixes from it.

    `sizes` holds the word count per source. Weights are set manually, so having more than
    `max_sources` sources is treated as a mistake and raises ValueError.

    The mix is deterministic for the same rows and seed, regardless of partitioning. Null is a valid
    source, and null or empty texts have size 0. Duplicate rows count separately, and ties are
    broken by row values. Long texts are counted in full. Extra input columns cannot collide with
    internal ones. Empty input returns an empty result.
    """

    def __init__(
        self, docs: DataFrame, seed: int = 0, max_sources: int = 100_000
    ) -> None:
        self._order = ["key", *tie_break_columns(docs)]
        # Wrap the source in a struct for a null-safe join key: null struct fields compare equal.
        source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
            "series"
        )
        sort_key = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "row.doc_id", "row.text"), 1
        )
        range_bits = (shuffle_partitions(docs) - 1).bit_length()
        self._rows = (
            docs.select(row_struct(), source_key, word_count("text").alias("weight"))
            .withColumn("key", sort_key)
            .withColumn("range", F.shiftright("key", 63 - range_bits))
        )
        self._offsets = range_offsets(self._rows)
        totals = (
            self._offsets.groupBy("series.source").sum("total").limit(max_sources + 1)
        )
        self.sizes: dict[Source, int] = dict(totals.collect())
        if len(self.sizes) > max_sources:
            raise ValueError(f"the corpus has more than {max_sources} sources")

    def plan(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return each row's doc_id, size, source_size, target, words sampled (`taken`) and source.

        For each source, `taken` sums to the rounded target, unless the source has no words.
        """
        without_text = self._rows.withColumn("doc_id", F.col("row.doc_id")).drop("row")
        allocations = self._taken(without_text, ["key", "doc_id", "weight"], targets)
        return allocations.select(
            "doc_id", "size", "source_size", "target", "taken", "series.source"
        )

    def draw(self, targets: Mapping[Source, float]) -> DataFrame:
        """Return the mix with the input columns, emitting each row once per epoch that samples it.

        At most one document per source is truncated, at the word where the budget runs out.
        """
        sampled = self._taken(self._rows, self._order, targets).filter("taken > 0")
        epoch_offsets = F.sequence(F.lit(0), F.col("taken") - 1, F.col("size"))
        copies = sampled.withColumn("given", F.explode(epoch_offsets))
        remaining_words = F.col("taken") - F.col("given")
        truncated_text = F.when(
            remaining_words < F.col("size"), first_words("row.text", remaining_words)
        )
        return unpack_with_text(copies, truncated_text.otherwise(F.col("row.text")))

    def _taken(
        self, df: DataFrame, order_by: list, targets: Mapping[Source, float]
    ) -> DataFrame:
        if any(target < 0 for target in targets.values()):
            raise ValueError("a target cannot be negative")
        schema = "series struct<source string>, source_size long, target double"
        budget_rows = (
            ({"source": s}, size, targets.get(s, 0.0)) for s, size in self.sizes.items()
        )
        budgets = create_local_df(
            self._rows.sparkSession, budget_rows, StructType.fromDDL(schema)
        )
        df = prefix_sums(df, self._offsets, order_by).join(
            F.broadcast(budgets), "series"
        )
        df = df.withColumnRenamed("weight", "size").withColumns(
            {
                "budget": F.round("target").cast("long"),
                "epoch": F.greatest("source_size", F.lit(1)),
            }
        )
        partial_epoch_sql = "least(size, greatest(budget % epoch - before, 0))"
        return df.withColumn(
            "taken", F.expr(f"budget DIV epoch * size + {partial_epoch_sql}")
        )
