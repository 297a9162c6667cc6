"""Define and evaluate data quality checks.

A table's checks and row count are computed in a single scan, and every failure is reported
independently. Only counting the duplicates for a uniqueness check requires a second scan.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECK_KINDS = (
    "not_null",
    "unique",
    "min",
    "max",
    "non_negative",
    "accepted_values",
    "custom",
)

_RESULT_TYPE = "struct<check_name: string, column_name: string, failures: bigint>"


@dataclass(frozen=True)
class ValueCheck:
    """A row-level check on a column. Each row that violates it counts as one failure."""

    kind: str
    column: str
    offends: Callable[[Column], Column]

    @property
    def name(self) -> str:
        return self.kind

    def fails(self) -> Column:
        """Return whether a row violates the rule. Nulls pass unless the rule tests for them."""
        return F.coalesce(self.offends(F.col(self.column)), F.lit(False))

    def failures(self) -> Column:
        return F.count_if(self.fails())


@dataclass(frozen=True)
class UniqueCheck:
    """A uniqueness check on a column. Each duplicated non-null value counts as one failure.

    The values are compared only if the `may_repeat` aggregate is true for some `by` group. By
    default, this pre-check groups by the column itself and tests for a count above one.
    """

    column: str
    by: tuple[str, ...] = ()
    may_repeat: Callable[[], Column] | None = None
    kind = name = "unique"

    def doubt(self) -> Column:
        return self.may_repeat() if self.may_repeat else F.count(self.column) > 1

    def count_repeated(self, df: DataFrame) -> int:
        value_counts_df = (
            df.filter(F.col(self.column).isNotNull()).groupBy(self.column).count()
        )
        return value_counts_df.filter("count > 1").count()


@dataclass(frozen=True)
class TableCheck:
    """A table-level check that a SQL aggregate equals `expected`. The failure count is 0 or 1."""

    name: str
    aggregate: str
    expected: bool | int | float | str = True
    kind = "custom"
    column = None

    def failures(self) -> Column:
        return (~F.expr(self.aggregate).eqNullSafe(self.expected)).cast("long")


Check = ValueCheck | UniqueCheck | TableCheck


def not_null(column: str) -> ValueCheck:
    """Return a check that the column has no nulls."""
    return ValueCheck("not_null", column, F.isnull)


def at_least(column: str, bound: float) -> ValueCheck:
    """Return a check that no value is less than `bound`."""
    return ValueCheck("min", column, lambda value: value < bound)


def at_most(column: str, bound: float) -> ValueCheck:
    """Return a check that no value is greater than `bound`."""
    return ValueCheck("max", column, lambda value: value > bound)


def non_negative(column: str) -> ValueCheck:
    """Return a check that no value is negative or NaN."""
    return ValueCheck(
        "non_negative", column, lambda value: (value < 0) | F.isnan(value)
    )


def accepted_values(column: str, values: Sequence[str]) -> ValueCheck:
    """Return a check that every non-null value exactly matches one of `values`."""
    return ValueCheck("accepted_values", column, lambda value: ~value.isin(*values))


@dataclass(frozen=True)
class CheckPolicy:
    """The check kinds that are disabled for all tables."""

    disabled: frozenset[str] = frozenset()

    def __post_init__(self) -> None:
        if unknown := set(self.disabled) - set(CHECK_KINDS):
            raise ValueError(f"unknown kinds of check: {sorted(unknown)}")

    def select(self, checks: Iterable[Check]) -> list[Check]:
        """Return the enabled checks."""
        return [check for check in checks if check.kind not in self.disabled]


ALL_CHECKS = CheckPolicy()


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: check_name, column_name, failures, passed and table row_count."""
    if any(isinstance(check, UniqueCheck) for check in checks):
        counts = _count_failures_by_group(df, checks)
        df = df.sparkSession.range(0, 1, 1, 1)
        totals = [F.lit(n).cast("long") for n in counts]
    else:
        totals = [F.count("*"), *(check.failures() for check in checks)]
    results = F.array(*map(_result_struct, checks, totals[1:])).cast(
        f"array<{_RESULT_TYPE}>"
    )
    return (
        df.select(results.alias("results"), totals[0].alias("row_count"))
        .select(F.inline("results"), "row_count")
        .selectExpr(
            "check_name",
            "column_name",
            "failures",
            "failures = 0 AS passed",
            "row_count",
        )
    )


def _count_failures_by_group(df: DataFrame, checks: Sequence[Check]) -> list[int]:
    """Return the row count and failure counts, summed over the first uniqueness check's groups."""
    unique_check = next(check for check in checks if isinstance(check, UniqueCheck))
    additive_aggs = {
        check: check.failures() for check in checks if isinstance(check, ValueCheck)
    }
    partial_aggs = [
        F.count("*"),
        unique_check.doubt().cast("long"),
        *additive_aggs.values(),
    ]
    grouped_df = df.groupBy(*(unique_check.by or [unique_check.column])).agg(
        F.array(*partial_aggs).alias("parts")
    )
    sums = (F.zeroifnull(F.sum(F.col("parts")[i])) for i in range(len(partial_aggs)))
    row_count, flagged_group_count, *failures = grouped_df.agg(*sums).first()
    failures_by_check = dict(zip(additive_aggs, failures)) | (
        {} if flagged_group_count else {unique_check: 0}
    )

    def count_failures(check: Check) -> int:
        if check in failures_by_check:
            return failures_by_check[check]
        if isinstance(check, UniqueCheck):
            return check.count_repeated(df)
        return df.agg(check.failures()).first()[0]

    return [row_count, *map(count_failures, checks)]


def all_pass(checks: Iterable[ValueCheck | TableCheck]) -> Column:
    """Return an aggregate that is true if a group of rows passes all the checks."""
    return reduce(and_, (check.failures() == 0 for check in checks), F.lit(True))


def row_passes(checks: Iterable[ValueCheck]) -> Column:
    """Return whether a row passes all the checks."""
    return reduce(and_, (~check.fails() for check in checks), F.lit(True))


def split_valid_invalid(
    df: DataFrame, checks: Sequence[ValueCheck]
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and invalid rows with failed_checks (sorted `column:check` labels)."""
    checks_by_label = {f"{check.column}:{check.name}": check for check in checks}
    failed_labels = (
        F.when(checks_by_label[label].fails(), label)
        for label in sorted(checks_by_label)
    )
    is_valid = row_passes(checks)
    invalid_df = df.filter(~is_valid).withColumn(
        "failed_checks", F.concat_ws(",", *failed_labels)
    )
    return df.filter(is_valid), invalid_df


def _result_struct(check: Check, failures: Column) -> Column:
    return F.struct(F.lit(check.name), F.lit(check.column), failures).cast(_RESULT_TYPE)
