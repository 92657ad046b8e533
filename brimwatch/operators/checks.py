"""Building blocks for data-quality checks.

A check counts violations. Its result is a row of `table_name`, `check_name`, `violations` and `passed`,
which it gives even for an empty table. The checks of one `tally` share a single pass over their table. Those of
an `Audit` need no pass of their own: they are counted while their table is being written.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructType

from brimwatch.session import observed
from brimwatch.tables import Table

T = TypeVar("T")

_NUMERIC_TYPES = ("int", "bigint", "double")


class Audit(NamedTuple):
    """Checks that are counted as `rows` go by. `violations` are aggregates without DISTINCT or FILTER."""

    rows: DataFrame
    table_name: str
    violations: Mapping[str, Column]

    def during(self, action: Callable[[DataFrame], T]) -> tuple[T, dict[str, int]]:
        """The result of an `action` that reads the rows once, and the count of each check."""

        def without_placeholders(rows: DataFrame) -> T:
            return action(rows.filter("is_row") if "is_row" in rows.columns else rows)

        return observed(self.rows, without_placeholders, **self.violations)


def in_groups(
    rows: DataFrame,
    table: Table,
    key: Sequence[str] = (),
    expected: DataFrame | None = None,
    **figures: str,
) -> DataFrame:
    """`rows` in the stored order of `table`, each with what an `Audit` needs to know about its group.

    A group is the rows that share `key`, the leading columns of that order, by default all. It is marked once, by
    `is_first`, and each of `figures` is an aggregate over it. The sort that the table needs anyway does the work.

    Each `expected` key joins its group as a placeholder, so that even a group without rows is seen. Only the
    others have `is_row`.
    """
    key = list(key or table.order)
    rows = rows.withColumn("is_row", F.lit(True))
    if expected is not None:
        rows = combine([rows, expected.selectExpr(*key, "false AS is_row")])
    in_order = Window.partitionBy(*key).orderBy(*(table.order[len(key) :] or key))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.repartitionByRange(*key).withColumns(
        {
            "is_first": F.row_number().over(in_order) == 1,
            **{name: F.expr(figure).over(whole) for name, figure in figures.items()},
        }
    )


def offending(condition: Column | str) -> Column:
    """Counts the rows for which `condition`, a column or SQL text, is true."""
    return (
        F.expr(f"count_if({condition})")
        if isinstance(condition, str)
        else F.count_if(condition)
    )


def unless_some(condition: str = "true") -> Column:
    """Counts 1 if no row meets `condition`."""
    return F.expr(f"bigint(count_if({condition}) = 0)")


def is_unpopulated(column: str) -> str:
    """SQL that is true where a column of any type is null or the empty text."""
    return (
        f"({column} IS NULL OR typeof({column}) = 'string' AND string({column}) = '')"
    )


def unpopulated(*columns: str) -> Column:
    """Counts the rows in which one of `columns` is null or the empty text."""
    return offending(" OR ".join(map(is_unpopulated, columns)))


def outside(column: str, allowed: Iterable[str]) -> Column:
    """Counts the rows whose label is missing or not one of `allowed`."""
    return offending(~F.col(column).isin(*allowed).eqNullSafe(True))


def repeated(*key: str) -> Column:
    """Counts the rows beyond the first for each value of `key`."""
    return F.expr(f"count(*) - count(DISTINCT struct({', '.join(key)}))")


def tally(
    rows: DataFrame,
    table_name: str,
    violations: Mapping[str, Column],
    **details: Column,
) -> DataFrame:
    """One result row per entry of `violations`. Each of `details` is a further aggregate to report."""
    counts = F.map_from_arrays(F.lit(list(violations)), F.array(*violations.values()))
    found = rows.select(
        counts.alias("counts"),
        *(detail.alias(name) for name, detail in details.items()),
    )
    return found.selectExpr(
        "*", "explode_outer(counts) AS (check_name, violations)"
    ).selectExpr(
        f"'{table_name}' AS table_name",
        "check_name",
        "violations",
        "violations = 0 AS passed",
        *details,
    )


def combine(results: Iterable[DataFrame]) -> DataFrame:
    """The results of several checks as one table."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), results
    )


def side_by_side(*summaries: DataFrame) -> DataFrame:
    """Several one-row summaries with different columns as one row."""
    stacked = combine(summaries)
    return stacked.selectExpr(*(f"max({name}) AS {name}" for name in stacked.columns))


def unique_key(
    rows: DataFrame, table_name: str, check_name: str, key: Sequence[str]
) -> DataFrame:
    """Checks that no `key` occurs twice, and reports in `repeated_keys` how many do."""
    repeats = rows.groupBy(*key).count().filter("count > 1")
    surplus = F.expr("coalesce(sum(count - 1), 0)")
    return tally(repeats, table_name, {check_name: surplus}, repeated_keys=F.count("*"))


def value_span(rows: DataFrame, key: str, attribute: str) -> DataFrame:
    """Per `key`, the `least` and `greatest` known `attribute`. They differ if the key has several."""
    pairs = (
        rows.filter(f"{key} IS NOT NULL AND {attribute} IS NOT NULL")
        .select(key, attribute)
        .distinct()
    )
    return pairs.groupBy(key).agg(
        F.min(attribute).alias("least"), F.max(attribute).alias("greatest")
    )


def allowed_labels(
    rows: DataFrame, table_name: str, columns: Sequence[str], allowed: DataFrame
) -> DataFrame:
    """Checks each of `columns` against the labels allowed for it, and lists the others in `bad_labels`.

    Each of `rows` stands for `count` rows of the table.
    """
    labels = rows.unpivot(["count"], list(columns), "label_kind", "label_text")
    in_use = labels.groupBy("label_kind", "label_text").agg(
        F.sum("count").alias("count")
    )
    invalid = in_use.join(allowed, ["label_kind", "label_text"], "left_anti")
    every_check = rows.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))).alias("label_kind"), F.lit(0).alias("count")
    )
    found = (
        combine([invalid, every_check])
        .groupBy("label_kind")
        .agg(
            F.expr("sum(count) AS violations"),
            F.expr("sort_array(collect_list(label_text)) AS labels"),
        )
    )
    return found.selectExpr(
        f"'{table_name}' AS table_name",
        "label_kind AS check_name",
        "violations",
        "violations = 0 AS passed",
        "if(size(labels) > 0, array_join(labels, '|'), NULL) AS bad_labels",
    )


def presence(tables: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """One row per `key` in any of `tables`, with a column per table that counts its rows there."""
    tagged = combine(
        rows.selectExpr(*key, f"'{name}' AS found_in") for name, rows in tables.items()
    )
    return tagged.groupBy(*key).agg(
        *(F.expr(f"count_if(found_in = '{name}') AS {name}") for name in tables)
    )


def differences(
    left: DataFrame, right: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """The keys that only one of two tables has, or whose rows differ in a column that both have.

    Doubles agree within the relative `tolerance`, because sums depend on the order of their terms.
    """
    compared = [
        field
        for field in left.schema
        if field.name in right.columns and field.name not in key
    ]

    def agrees(name: str, is_double: bool) -> str:
        ours, theirs = f"ours.{name}", f"theirs.{name}"
        close = f"(abs({ours} - {theirs}) <= {tolerance} * greatest(abs({ours}), abs({theirs}))) IS TRUE"
        return (
            f"({ours} <=> {theirs} OR {close})" if is_double else f"{ours} <=> {theirs}"
        )

    def packed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(
            *key, F.struct(*(field.name for field in compared)).alias(side)
        )

    tests = ["ours IS NOT NULL", "theirs IS NOT NULL"]
    tests += [
        agrees(field.name, isinstance(field.dataType, DoubleType)) for field in compared
    ]
    return (
        packed(left, "ours")
        .join(packed(right, "theirs"), list(key), "full")
        .filter(f"NOT ({' AND '.join(tests)})")
    )


def missing_columns(found: Sequence[str], table: Table) -> list[str]:
    """A complaint for each column of `table` that is not among those `found`."""
    return [
        f"{table.name} lacks the column {name}"
        for name in table.columns
        if name not in found
    ]


def schema_faults(found: StructType, table: Table) -> list[str]:
    """What keeps data with the schema `found` from being read as `table`."""
    numbers = [
        field for field in found if table.types.get(field.name) in _NUMERIC_TYPES
    ]
    mistyped = [
        field.name for field in numbers if not isinstance(field.dataType, NumericType)
    ]
    return missing_columns(found.names, table) + [
        f"{table.name}.{name} is not numeric" for name in mistyped
    ]


def text_faults(texts: DataFrame, table: Table) -> list[str]:
    """A complaint for each column of `texts` with a value that cannot be read as its type in `table`."""
    lost = (
        f"count({name}) - count(TRY_CAST({name} AS {kind}))"
        for name, kind in table.types.items()
    )
    counts = zip(table.types.items(), texts.selectExpr(*lost).first())
    return [
        f"{table.name}.{name} cannot be read as {kind} ({count})"
        for (name, kind), count in counts
        if count
    ]
