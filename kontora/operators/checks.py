"""Table checks: keys, references, required columns and string widths.

Parquet enforces none of these, so loads run them before writing and fail
without writing on any violation. Each check is one aggregation (or one
anti-join) over the whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontora.functions.text import code_points
from kontora.operators.ledger import dealt


class ConstraintViolation(RuntimeError):
    """A load or check found rows that break a table rule."""


def duplicate_key_values(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them."""
    return (df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def primary_key_violations(df: DataFrame, key: str) -> Column:
    """Aggregate over ``groupBy(key).count()``: rows whose key is NULL or repeated."""
    return F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("_n") > 1), F.col("_n"))),
                      F.lit(0)).cast("bigint")


def count_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counted.agg(primary_key_violations(counted, key).alias("violations"))


def any_of(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def too_long(col: str, width: int) -> Column:
    return F.coalesce(code_points(F.col(col)) > width, F.lit(False))


def rule_counts(df: DataFrame, required: list[str], widths: dict[str, int]) -> DataFrame:
    """Per column and rule ('null', 'too_long'), the number of violating rows.

    One aggregation computes every count; the result is stacked to long form.
    """
    exprs, labels = [], []
    for c in required:
        exprs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_{len(labels)}"))
        labels.append((c, "null"))
    for c, w in widths.items():
        exprs.append(F.count(F.when(too_long(c, w), F.lit(1))).alias(f"_{len(labels)}"))
        labels.append((c, "too_long"))
    if not exprs:
        return df.sparkSession.createDataFrame([], "column_name string, rule string, violations bigint")
    wide = df.agg(*exprs)
    pairs = ", ".join(f"'{c}', '{r}', _{i}" for i, (c, r) in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {pairs}) as (column_name, rule, violations)")


def row_rule_counts(df: DataFrame, required: list[str], widths: dict[str, int]) -> DataFrame:
    """Rows with any NULL required column, and rows with any over-long string."""
    nulls = any_of([F.col(c).isNull() for c in required])
    longs = any_of([too_long(c, w) for c, w in widths.items()])
    return df.agg(F.count(F.when(nulls, F.lit(1))).alias("not_null"),
                  F.count(F.when(longs, F.lit(1))).alias("width"))


def require_columns(df: DataFrame, table: str, required: list[str], widths: dict[str, int]) -> None:
    """Fail when a required column is NULL or a string is longer than its width."""
    bad = rule_counts(df, required, widths).where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.column_name} {r.rule}: {r.violations}" for r in bad)
        raise ConstraintViolation(f"{table}: {detail}")


def ruled(df: DataFrame, table: str, required: list[str], widths: dict[str, int]) -> DataFrame:
    """The same rows, but the job that writes them fails on a NULL in a required column or an over-long string.

    So the rules cost no pass of their own, and a rejected load stops at its first bad row.
    """
    def fail(column: str, rule: str) -> Column:
        return F.raise_error(F.lit(f"{table}: {column} {rule}"))

    columns = []
    for name in df.columns:
        value = F.col(name)
        if name in widths:
            value = F.when(too_long(name, widths[name]), fail(name, "too_long")).otherwise(value)
        if name in required:
            value = F.when(F.col(name).isNull(), fail(name, "null")).otherwise(value)
        columns.append(value.alias(name))
    return df.select(*columns)


def _number(df: DataFrame, column: str) -> Column:
    """A key as a whole number, so that keys of all kinds fit into one column."""
    return (F.unix_date(column) if dict(df.dtypes)[column] == "date" else F.col(column)).cast("bigint")


def key_uses(rows: DataFrame, key: str) -> DataFrame:
    """How many rows (``n``) have each ``value`` of a key that should be unique.

    Such keys hardly repeat: counting them where they are read would hold a whole input split in
    memory, so they are dealt to small shares first.
    """
    values = rows.select(F.lit(key).alias("column"), _number(rows, key).alias("value"))
    return dealt(values, "value").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def require_keys(rows: DataFrame, table: str, key: str, refs: dict[str, tuple[DataFrame, str]] | None = None) -> int | None:
    """Fail when a key is NULL or repeated, or a reference is NULL or matches no parent row; return the highest key.

    ``refs`` maps a column to its parent table and key. References are counted per value where they
    are read, so a value that most rows share costs no more than another.
    """
    def totals(counted: DataFrame, broken: Column) -> DataFrame:
        return counted.groupBy("column").agg(
            F.sum(F.when(broken, F.col("n")).otherwise(0)).alias("violations"), F.max("value").alias("highest"))

    checked = totals(key_uses(rows, key), F.col("value").isNull() | (F.col("n") > 1))
    if refs:
        values = F.array(*[F.struct(F.lit(name).alias("column"), _number(rows, name).alias("value")) for name in refs])
        counted = rows.select(F.explode(values).alias("one")).groupBy("one.column", "one.value").agg(F.count(F.lit(1)).alias("n"))
        parents = reduce(DataFrame.unionByName, [
            parent.select(F.lit(name).alias("column"), _number(parent, parent_key).alias("value"), F.lit(True).alias("known")).distinct()
            for name, (parent, parent_key) in refs.items()])
        checked = checked.unionByName(totals(counted.join(parents, ["column", "value"], "left"), F.col("known").isNull()))
    found = checked.collect()
    bad = [f"{row.column}: {row.violations}" for row in sorted(found) if row.violations]
    if bad:
        raise ConstraintViolation(f"{table}: NULL, repeated or unknown keys, {', '.join(bad)}")
    return next((row.highest for row in found if row.column == key), None)


def unknown_references(child: DataFrame, refs: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per reference column, the number of rows whose value is NULL or has no parent row.

    ``refs`` maps a column to its parent table and key. Rows are counted per value
    first, so a value that most rows share costs no more than another.
    """
    parts = []
    for column, (parent, key) in refs.items():
        values = child.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        parents = parent.select(F.col(key).alias("_parent")).distinct()
        missing = values.join(parents, F.col("_value") == F.col("_parent"), "left_anti")
        parts.append(missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations"))
                     .select(F.lit(column).alias("column_name"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def require_parents(child: DataFrame, table: str, refs: dict[str, tuple[DataFrame, str]]) -> None:
    """Fail when a reference is NULL or matches no parent row."""
    bad = unknown_references(child, refs).where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r.column_name}: {r.violations}" for r in bad)
        raise ConstraintViolation(f"{table}: NULL or unknown references, {detail}")
