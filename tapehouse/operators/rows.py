"""DataFrame helpers for projection, aggregation, deduplication, lookup joins and reshaping."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapehouse.categories import EventCategory
from tapehouse.functions.codes import event_ref
from tapehouse.functions.sqltext import listed, literal, sort_key_expr, record


def project(rows: DataFrame, /, *exprs: str, **columns: str) -> DataFrame:
    """``select`` with SQL expressions, aliased by keyword."""
    return rows.selectExpr(
        *exprs, *[f"{expr} AS {name}" for name, expr in columns.items()]
    )


def derive(rows: DataFrame, /, **columns: str) -> DataFrame:
    """``withColumns`` with SQL expressions, aliased by keyword."""
    return rows.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """``groupBy`` and ``agg`` with SQL expressions, aliased by keyword."""
    return rows.groupBy(*map(F.expr, keys)).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in measures.items()]
    )


def evaluate_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns while preventing Catalyst from inlining them into each downstream filter."""
    return rows.selectExpr("*", f"inline(array({record(**columns)}))")


def unpivot(
    rows: DataFrame,
    id_columns: Sequence[str],
    output_columns: Sequence[str],
    exprs_by_label: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Unpivot to one row per entry of ``exprs_by_label``, with its label and values in ``output_columns``."""
    stack_args = listed(
        listed([literal(label), *expressions])
        for label, expressions in exprs_by_label.items()
    )
    return rows.selectExpr(
        *id_columns,
        f"stack({len(exprs_by_label)}, {stack_args}) AS ({listed(output_columns)})",
    )


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame:
    """Union by column name, skipping None. Missing columns are filled with nulls."""
    input_dfs = [df for df in dfs if df is not None]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), input_dfs
    )


def _select_row_per_key(
    agg_function: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, str],
) -> DataFrame:
    # Use an aggregate instead of a window: partial aggregation emits at most one row per key per input
    # partition, so even a key with billions of duplicates reaches its reducer as a handful of rows.
    payload = listed(name for name in rows.columns if name not in keys)
    selected = aggregate(
        rows,
        keys,
        _row=f"{agg_function}(struct({payload}), {sort_key_expr(order)})",
        **totals,
    )
    return selected.selectExpr(*keys, "_row.*", *totals)


def first_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """Return the first row per key by ``order``, with ``totals`` aggregated over all of the key's rows."""
    return _select_row_per_key("min_by", rows, keys, order, totals)


def last_by(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: str
) -> DataFrame:
    """Return the last row per key by ``order``, with ``totals`` aggregated over all of the key's rows."""
    return _select_row_per_key("max_by", rows, keys, order, totals)


def deduplicate_by_id(rows: DataFrame, id_column: str = "arrival_id") -> DataFrame:
    """Drop redelivered rows. Rows with the same id are assumed to be exact duplicates."""
    return first_by(rows, [id_column], [id_column])


def deduplicate_events(rows: DataFrame, id_column: str = "arrival_id") -> DataFrame:
    """Deduplicate events across redeliveries and replicas, keeping the earliest arrival."""
    return first_by(rows, ["event_ref"], [id_column])


def get_latest_versions(
    versions: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return the latest version per key of a slowly changing dimension, regardless of input order.

    Returns the keys and ``columns``, or all columns if none are given.
    """
    order = ["ingestion_time", "arrival_id"]
    if not columns:
        return last_by(versions, keys, order)
    return last_by(project(versions, *keys, *order, *columns), keys, order).drop(*order)


def make_latest_revision_combiner(
    keys: Sequence[str],
) -> Callable[[DataFrame], DataFrame]:
    """Return a combiner that keeps the highest ``revision`` per key, for tables that append corrections."""
    return partial(last_by, keys=keys, order=["revision"])


def lookup_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table of any size.

    Spark broadcasts ``dimension`` only if it is small enough. Otherwise, adaptive query execution
    splits skewed partitions, but only if both sides come directly from their own shuffle, which
    a side that was just aggregated by ``keys`` does not. Adding a hash of the keys as an extra
    join key forces that shuffle.
    """
    fact_types = dict(facts.dtypes)
    dimension_types = dict(dimension.dtypes)
    if any(fact_types[key] != dimension_types[key] for key in keys):
        raise TypeError(
            f"the keys {list(keys)} must have the same types on both sides, to hash alike"
        )
    columns_with_hash = ["*", f"xxhash64({listed(keys)}) AS _hash"]
    return (
        facts.selectExpr(*columns_with_hash)
        .join(dimension.selectExpr(*columns_with_hash), ["_hash", *keys], how)
        .drop("_hash")
    )


def conform(rows: DataFrame, category: EventCategory, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns``, then the category's fields, ordered and cast to match its schema.

    Missing optional fields are filled with nulls; a missing required field raises ``ValueError``.
    """
    input_columns = set(rows.columns)
    missing = [
        field.name
        for field in category.schema
        if not field.nullable and field.name not in input_columns
    ]
    if missing:
        raise ValueError(f"rows lack the required fields {missing} of {category.topic}")
    fields = {
        field.name: f"CAST({field.name if field.name in input_columns else 'NULL'} AS {field.dataType.simpleString()})"
        for field in category.schema
    }
    return project(rows, *extra_columns, **fields)


def to_category_events(
    rows: DataFrame,
    category: EventCategory,
    *extra_columns: str,
    **constants: str | None,
) -> DataFrame:
    """Add constant columns and ``event_ref`` to a connector's rows and conform them to the category schema."""
    with_constants = derive(
        rows, **{name: literal(value) for name, value in constants.items()}
    )
    return conform(
        derive(with_constants, event_ref=event_ref(category)), category, *extra_columns
    )
