"""Evaluate multiple window formulas over the same series in a single batch."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tickloom.dataframes import with_columns
from tickloom.operators.series import Series

# Zero-based index of a bar within its series. Helper and value expressions can reference it.
BAR_NO = "_bar_no"


@dataclass(frozen=True)
class Formula:
    """A column expression and the total number of preceding and following rows its windows require.

    Intermediate columns are computed in stages, and each stage may reference earlier ones: ``summed``
    (per-row amounts for running sums), then ``inputs``, ``helpers`` and ``terms``. Formulas share
    intermediate columns by giving them the same name. If ``holds`` is set, null values are forward-filled
    from the previous bar.
    """

    value: str
    look_back: int = 0
    look_ahead: int = 0
    summed: Mapping[str, str] = field(default_factory=dict)
    inputs: Mapping[str, str] = field(default_factory=dict)
    helpers: Mapping[str, str] = field(default_factory=dict)
    terms: Mapping[str, str] = field(default_factory=dict)
    holds: bool = False


def apply_formulas(series: Series, formulas: Mapping[str, Formula]) -> DataFrame:
    """Add one column per formula, using a single shuffle and one pass over the rows per stage."""
    summed = {}
    inputs = {BAR_NO: series.position}
    helpers = {}
    terms = {}
    for formula in formulas.values():
        summed |= formula.summed
        inputs |= formula.inputs
        helpers |= formula.helpers
        terms |= formula.terms
    df = replace(series, rows=with_columns(series.rows, **summed)).spans(
        look_back=max((formula.look_back for formula in formulas.values()), default=0),
        look_ahead=max(
            (formula.look_ahead for formula in formulas.values()), default=0
        ),
        sums=list(summed),
    )
    for stage in (
        inputs,
        helpers,
        terms,
        {column: formula.value for column, formula in formulas.items()},
    ):
        df = with_columns(df, **stage)
    df = series.fill_forward(
        df, [column for column, formula in formulas.items() if formula.holds], BAR_NO
    )
    return series.own_rows(df).drop(*summed, *inputs, *helpers, *terms)
