"""Facts: one authoritative reading per date, period and unit.

A key repeats in staging when a file is corrected or a unit reports through several connection
points. The largest reading wins, and readings are never added. Ties go to the smallest fuel type,
site and technology, so the result does not depend on the order of the rows.
"""

from collections.abc import Collection, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow import schema
from meterflow.functions.calendar import month_of
from meterflow.functions.text import surrogate_key
from meterflow.functions.vectors import (
    has_duplicate_periods,
    period_mask,
    slot_mask,
    slot_sum,
)
from meterflow.operators.reshape import merge_vectors, pack_periods, unpack_periods
from meterflow.operators.selection import (
    select_max_readings,
    pack_candidates,
    deduplicate_day_vectors,
)
from meterflow.schema import READING_KEY, UNIT_ATTRIBUTES, UNIT_DAY

FUEL = UNIT_ATTRIBUTES[:1]
FUEL_AND_SITE = UNIT_ATTRIBUTES[:2]
# A date with more readings than this is split by unit over several files.
READINGS_PER_FILE = 750_000


def build_fact_days(
    staged: DataFrame, attributes: Sequence[str] = UNIT_ATTRIBUTES
) -> DataFrame:
    """The facts of staged readings as day vectors; a day whose codes vary has several of them.

    `attributes` may be any leading part of the tie-break order. The ones left out cannot change
    the values of the ones kept, and their columns are then not read at all.
    """
    return select_max_readings(staged, UNIT_DAY, _validate_attribute_prefix(attributes))


def build_fact_days_by_date(
    staged: DataFrame, date_sizes: Collection[int] | None = None
) -> DataFrame:
    """The `fact_days`, dealt to tasks as a table that is partitioned by date needs them.

    A small date lies in one task and a hot one in many. Knowing each date's number of readings lets
    the shuffle that brings rivals together serve the write as well. Unless these `date_sizes` are
    given, `staged` is scanned for them. They size the tasks and cannot change the result.
    """
    if date_sizes is None:
        date_sizes = [
            size for _, size in staged.groupBy("trading_date").count().collect()
        ]
    largest = max([1, *date_sizes])
    total = sum(date_sizes)
    cores = staged.sparkSession.sparkContext.defaultParallelism
    file_no = F.pmod(F.xxhash64("gen_code"), F.lit(ceil(largest / READINGS_PER_FILE)))
    rivals = (
        pack_candidates(staged, UNIT_DAY, UNIT_ATTRIBUTES)
        .withColumn("file_no", file_no)
        .repartition(
            max(cores, ceil(total / READINGS_PER_FILE)), "trading_date", "file_no"
        )
    )
    return deduplicate_day_vectors(
        rivals, [*UNIT_DAY, "file_no"], UNIT_ATTRIBUTES
    ).drop("file_no")


def build_raw_fact_days(
    days: DataFrame, attributes: Sequence[str] = UNIT_ATTRIBUTES
) -> DataFrame:
    """The `fact_days` of rows that are day vectors already, such as dated raw rows."""
    spellings = merge_vectors(days, [*UNIT_DAY, *attributes])
    masked = spellings.withColumn("filled", slot_mask("readings"))
    return deduplicate_day_vectors(
        masked, UNIT_DAY, _validate_attribute_prefix(attributes)
    )


def compute_day_totals(days: DataFrame) -> DataFrame:
    """`fact_days` with trading_month and with each vector summed into one generation_kwh."""
    return days.withColumns(
        {
            "trading_month": month_of("trading_date"),
            "generation_kwh": slot_sum("readings"),
        }
    ).drop("readings")


def fact_rows(days: DataFrame, *extra: Column) -> DataFrame:
    """The fact rows of `fact_days`, under an id that is stable across runs, plus `extra`."""
    # A generator spells the date out once per day. Plain columns may be put off to each reading.
    day = F.col("trading_date")
    texts = F.struct(
        month_of(day).alias("trading_month"), day.cast("string").alias("date_text")
    )
    spelt = days.drop("trading_month").select("*", F.inline_outer(F.array(texts)))
    facts = unpack_periods(spelt).withColumn(
        "generation_id", _generation_id("date_text")
    )
    return facts.select(*schema.FACTS.names, *extra)


def day_may_repeat_ids() -> Column:
    """Aggregate: whether a unit day repeats a period, or has a fact without the id of its own key.

    If no day does, the ids are unique short of an MD5 collision. Finding that out shuffles one row
    per unit day, where comparing the ids themselves would shuffle them all.
    """
    return (
        F.bool_or(~F.col("generation_id").eqNullSafe(_generation_id()))
        | has_duplicate_periods()
    )


def build_facts(staged: DataFrame) -> DataFrame:
    """The facts of staged readings, one row each."""
    return fact_rows(build_fact_days(staged))


def find_fact_changes(stored: DataFrame, days: DataFrame) -> DataFrame:
    """The facts in `days` that are new or strictly above the `stored` ones, with old_kwh."""
    # Nulls match within a struct, and unlike a null-safe join this one reuses the packing shuffle.
    key = {"unit_day": F.struct(*UNIT_DAY)}
    old = pack_periods(stored.withColumns(key), ["unit_day"])
    old = old.withColumnRenamed("readings", "old_readings")
    paired = days.withColumns(key).join(old, "unit_day", "left")
    old_kwh = F.element_at("old_readings", F.col("trading_period")).alias("old_kwh")
    return fact_rows(paired, old_kwh).filter(
        "old_kwh IS NULL OR generation_kwh > old_kwh"
    )


def with_upsert_outcomes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each fact's key, attributes and reading, with its outcome: inserted, updated or kept.

    `changes` are the `raised_facts` that were merged into `facts`. They are packed as masks beside
    the facts' day vectors, where a join would shuffle and sort every single fact.
    """
    keys = [*UNIT_DAY, *UNIT_ATTRIBUTES]
    period = "trading_period"
    is_new = F.isnull("old_kwh")
    marks = changes.select(
        *keys,
        F.when(is_new, F.col(period)).alias("inserted"),
        F.when(~is_new, F.col(period)).alias("updated"),
    )
    both = facts.unionByName(marks, allowMissingColumns=True)
    masks = (period_mask(name).alias(name) for name in ("inserted", "updated"))
    outcome = (
        F.when(F.bit_get("inserted", period) == 1, "inserted")
        .when(F.bit_get("updated", period) == 1, "updated")
        .otherwise("kept")
    )
    return unpack_periods(pack_periods(both, keys, *masks)).select(
        *READING_KEY, *UNIT_ATTRIBUTES, "generation_kwh", outcome.alias("outcome")
    )


def _generation_id(date: str = "trading_date") -> Column:
    return surrogate_key(date, "trading_period", "gen_code")


def _validate_attribute_prefix(attributes: Sequence[str]) -> Sequence[str]:
    if tuple(attributes) != UNIT_ATTRIBUTES[: len(attributes)]:
        raise ValueError(f"attributes must be a leading part of {UNIT_ATTRIBUTES}")
    return attributes
