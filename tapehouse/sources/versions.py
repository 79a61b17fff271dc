"""Schema evolution: read files written with older or newer versions of a category's schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapehouse.categories import EventCategory
from tapehouse.functions.sqltext import literal
from tapehouse.operators.rows import project, union_by_name
from tapehouse.sources.inputs import SCHEMAS


def read_schema_versions(
    spark: SparkSession, paths_by_version: Mapping[int, str], category: EventCategory
) -> DataFrame:
    """Read each version's directory with the current schema, add ``schema_version`` and union the results.

    Columns are resolved by name: missing columns are read as null, and columns not in the current
    schema are ignored. This lets the schema gain columns without rewriting existing files.
    """
    reader = spark.read.schema(SCHEMAS[category.table])
    return union_by_name(
        project(
            reader.parquet(path),
            "arrival_id",
            f"{literal(version)} AS schema_version",
            *category.columns,
        )
        for version, path in paths_by_version.items()
    )
