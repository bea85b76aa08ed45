"""Aggregation below the catalogue join.

Enriching a fact multiplies it by the number of catalogue rows with its
product id, and most reports then group by catalogue attributes.  Joining
first moves every fact row through a shuffle and sends a hot product's rows to
one task.  Here the facts are first aggregated per product id (plus any
fact-side keys) - partial aggregation absorbs hot keys on the map side - and
only those partial results are joined to the catalogue and re-aggregated.
Sums, counts, minima and maxima give exactly what grouping the enriched rows
would give, catalogue repeats included, because every catalogue row still
receives its own copy of the partial result.

When ``catalogue`` is None the facts are taken as already enriched and are
grouped directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KINDS = {"sum", "count", "min", "max"}


@dataclass(frozen=True)
class Measure:
    """An aggregate over fact rows: ``kind`` is sum, count, min or max of ``expr``.

    A count with ``expr=None`` counts rows.
    """

    name: str
    kind: str
    expr: Column | None = None

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"unsupported measure kind {self.kind!r}")

    def first_pass(self) -> Column:
        if self.kind == "count":
            return (F.count(F.lit(1)) if self.expr is None else F.count(self.expr)).alias(self.name)
        return getattr(F, self.kind)(self.expr).alias(self.name)

    def second_pass(self) -> Column:
        c = F.col(self.name)
        if self.kind in ("sum", "count"):
            return F.sum(c).alias(self.name)
        return getattr(F, self.kind)(c).alias(self.name)


def rollup(
    facts: DataFrame,
    catalogue: DataFrame | None,
    fact_keys: dict[str, Column] | None,
    catalogue_keys: list[str],
    measures: list[Measure],
    keep_product_id: bool = False,
) -> DataFrame:
    """Group enriched facts by fact-side and catalogue keys.

    ``facts`` are cleaned facts (with ``product_id``) when ``catalogue`` is
    given, else already enriched rows.  ``fact_keys`` maps output names to
    expressions over fact columns; ``catalogue_keys`` names catalogue columns
    (``category``, ``product_name``, ``features``).  Output columns: fact
    keys, ``product_id`` when ``keep_product_id``, catalogue keys, measures.
    """
    fact_keys = dict(fact_keys or {})
    out_keys = list(fact_keys) + (["product_id"] if keep_product_id else []) + list(catalogue_keys)
    if catalogue is None:
        keyed = facts.withColumns(fact_keys) if fact_keys else facts
        return keyed.groupBy(*out_keys).agg(*[m.first_pass() for m in measures])
    from storefront.operators.etl import prepare_catalogue

    partial = facts.groupBy(F.col("product_id"), *[e.alias(n) for n, e in fact_keys.items()]).agg(
        *[m.first_pass() for m in measures]
    )
    cat = prepare_catalogue(catalogue).select("product_id", *catalogue_keys)
    joined = partial.join(cat, "product_id", "inner")
    return joined.groupBy(*out_keys).agg(*[m.second_pass() for m in measures])
