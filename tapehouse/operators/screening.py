"""Validation rules for warehouse loads. Screening adds a ``reasons`` column, which is null for valid rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tapehouse.categories import (
    BOOK_LEVELS,
    ECONOMIC_DATA,
    INSTRUMENT_KEY,
    RELEASE_KEY,
    SOURCE_COLUMN,
    EventCategory,
)
from tapehouse.functions.codes import resolve_scope_topic
from tapehouse.functions.numbers import all_finite
from tapehouse.functions.sqltext import all_matching_reasons, literal, is_in
from tapehouse.operators.books import LEVEL_IN_RANGE
from tapehouse.operators.rows import derive, lookup_join, project
from tapehouse.runtime import INLINE_GLOSSARY_TERMS


class Glossary:
    """The allowed values for each column, from the data dictionary's ``domain`` entries.

    A typical glossary is inlined as ``IN`` predicates. One that is too large to inline is joined
    instead.
    """

    def __init__(self, dictionary: DataFrame):
        self._entries = project(
            dictionary.filter("kind = 'domain'"), "category_field", "term"
        )
        limit = INLINE_GLOSSARY_TERMS.get(dictionary.sparkSession)
        entries = self._entries.take(limit + 1)
        self._inline = entries if len(entries) <= limit else None

    def governed(self, rows: DataFrame) -> list[str]:
        """Return the columns of ``rows`` that have a domain constraint."""
        entries = self._inline
        if entries is None:
            entries = (
                self._entries.filter(is_in("category_field", rows.columns))
                .drop("term")
                .distinct()
                .collect()
            )
        fields = {entry.category_field for entry in entries}
        return [name for name in rows.columns if name in fields]

    def violations(
        self, rows: DataFrame, columns: Iterable[str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Build a SQL predicate per column that matches non-null values outside its domain.

        Evaluate the predicates on the returned DataFrame, which has any lookup columns they need.
        """
        conditions = {}
        for name in columns:
            if self._inline is None:
                terms = self._entries.filter(f"category_field = {literal(name)}")
                terms = project(
                    terms, _term="term", **{f"_known_{name}": "true"}
                ).distinct()
                rows = lookup_join(
                    derive(rows, _term=f"string({name})"), terms, ["_term"], "left"
                )
                is_allowed = f"_known_{name} IS NOT NULL"
            else:
                terms = {
                    term
                    for field, term in self._inline
                    if field == name and term is not None
                }
                is_allowed = is_in(f"string({name})", sorted(terms))
            conditions[name] = f"({name} IS NOT NULL AND NOT {is_allowed})"
        return rows, conditions


def screen_events(
    rows: DataFrame, category: EventCategory, listing: DataFrame, glossary: Glossary
) -> DataFrame:
    """Validate ticks or book rows against the listed symbols, or figures against the listed releases."""
    join_keys = RELEASE_KEY if category is ECONOMIC_DATA else INSTRUMENT_KEY
    listed_keys = derive(project(listing, *join_keys).distinct(), _listed="true")
    joined, domain_violations = glossary.violations(
        lookup_join(rows, listed_keys, join_keys, "left"), glossary.governed(rows)
    )
    reasons = all_matching_reasons(
        not_finite=f"NOT {all_finite(*category.measures)}",
        unlisted="_listed IS NULL",
        outside_domain=" OR ".join(["false", *domain_violations.values()]),
        bad_level=f"NOT {LEVEL_IN_RANGE}" if category is BOOK_LEVELS else "false",
    )
    return project(joined, *rows.columns, reasons=reasons)


def screen_indicators(rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Validate indicators. Their base event does not need to have arrived yet."""
    joined, domain_violations = glossary.violations(
        rows, [SOURCE_COLUMN, "indicator_value_unit"]
    )
    reasons = all_matching_reasons(
        unknown_scope=f"{resolve_scope_topic('indicator_scope')} IS NULL",
        not_finite=f"NOT {all_finite('indicator_value')}",
        outside_domain=" OR ".join(domain_violations.values()),
    )
    return project(joined, *rows.columns, reasons=reasons)


def split_valid_invalid(screened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split screened rows into (valid, invalid). Invalid rows keep all their fields and ``reasons``."""
    return screened.filter("reasons IS NULL").drop("reasons"), screened.filter(
        "reasons IS NOT NULL"
    )
