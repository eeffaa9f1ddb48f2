"""Column specs for the two input types: per-entity detail rows, and time series with one total per date."""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from trendscore.functions.times import TimeLike, moment
from trendscore.operators.histories import Histories


@dataclass(frozen=True)
class PanelSpec:
    """Column names for panel data, where each row records an ``amount`` for an ``entity`` at a ``time``.

    ``tiebreak`` orders an entity's rows that share a time. ``by`` lists grouping columns, such as a store,
    whose groups are processed independently.
    """

    entity: str
    time: str
    amount: str
    tiebreak: tuple[str, ...] = ()
    by: tuple[str, ...] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.by, self.entity]

    @property
    def order(self) -> list[str]:
        return [self.time, *self.tiebreak]

    @property
    def columns(self) -> list[str]:
        return list(dict.fromkeys([*self.keys, *self.order, self.amount]))

    @property
    def is_usable(self) -> Column:
        """Whether a row has non-null keys, a non-null time and a positive amount."""
        not_null_checks = [col(name).isNotNull() for name in (*self.keys, self.time)]
        return reduce(operator.and_, not_null_checks, col(self.amount) > 0)

    def per(self, *group_cols: str) -> PanelSpec:
        return replace(self, by=(*self.by, *group_cols))

    def fitted_to(self, df: DataFrame) -> PanelSpec:
        """Adapt the spec to ``df``, replacing missing tiebreak columns with the amount to keep results deterministic."""
        available_cols = tuple(name for name in self.tiebreak if name in df.columns)
        return (
            self
            if available_cols == self.tiebreak
            else replace(self, tiebreak=(*available_cols, self.amount))
        )

    def usable(self, df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Filter to usable rows and select the panel's columns plus ``extra_cols``."""
        return df.filter(self.is_usable).select(
            *self.fitted_to(df).columns, *extra_cols
        )

    def histories(self, df: DataFrame) -> Histories:
        return Histories.of(df, self.keys, self.fitted_to(df).order)


@dataclass(frozen=True)
class SeriesSpec:
    """Column names for an aggregated time series with one ``total`` per ``time`` and ``by`` group."""

    time: str
    total: str
    by: tuple[str, ...] = ()

    @property
    def key(self) -> list[str]:
        return [*self.by, self.time]

    def since(self, df: DataFrame, cutoff: TimeLike) -> DataFrame:
        """Filter to rows at or after ``cutoff`` and select the series' columns."""
        return df.filter(col(self.time) >= moment(cutoff)).select(*self.key, self.total)

    def histories(self, df: DataFrame) -> Histories:
        return Histories.of(df, self.by, [self.time])
