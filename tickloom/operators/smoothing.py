"""Exponential smoothing implemented with window sums.

The recurrence ``y = decay * previous y + weight * x`` unrolls to a sum of all earlier inputs, each
multiplied by ``decay ** age``. Within a fixed-size *chunk* of rows (``lap`` in attribute and column
names), this is a cumulative sum of rescaled inputs. The chunk size is chosen so that
``decay ** chunk_size`` underflows a double, so a value depends only on its own chunk and the
previous one. This is not an approximation: older inputs have a weight of exactly 0 in floating
point. It also bounds the look-back each span needs, which allows long series to be split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from tickloom.operators.series import Series

# exp(-750) underflows to 0 as a double, while scale factors of up to exp(375) leave headroom for the inputs.
_LAP_LOG_DECAY = 750


@dataclass(frozen=True)
class SmoothedAverage:
    """An exponential moving average that uses the simple mean for the first ``period`` inputs.

    ``source`` is a row's input and ``count`` is the running input count. The first row may summarize
    ``count`` earlier inputs, in which case ``carried`` is their average. It is null on all other rows.
    """

    name: str
    source: str
    count: str
    period: int
    weight: float
    carried: str = "NULL"

    @property
    def look_back(self) -> int:
        """Number of preceding rows that can affect a value."""
        return self._lap + self.period

    def can_vanish(self, n_rows: int) -> bool:
        """Return whether ``n_rows`` zero inputs can decay the average to near underflow, though not to exactly 0."""
        return self._lap > 1 and n_rows > self._lap // 2

    def helpers(self, series: Series, position: str) -> dict[str, str]:
        """Return the intermediate columns required by :meth:`value`. ``position`` must be a consecutive row index."""
        input_total = f"coalesce({self.carried} * {self.count}, {self.source})"
        mean = f"try_divide(sum({input_total}) {series.so_far()}, {self.count})"
        # Weight the warm-up inputs so that they sum to their mean at the end of the warm-up period.
        weighted_input = f"""CASE
            WHEN {self.count} <= {self.period} THEN {input_total} / {self.period} * {self._fade(self.count, self.period)}
            ELSE coalesce({self.carried}, {self.weight!r}D * {self.source})
        END"""
        if self._lap == 1:
            return {f"{self.name}_mean": mean, f"{self.name}_in_lap": weighted_input}
        chunk_offset = f"{position} % {self._lap}"
        midpoint = self._lap // 2
        chunk_window = series.so_far(
            f"{position} div {self._lap}" if series.longest > self._lap else None
        )
        chunk_sum = f"sum({weighted_input} * {self._fade(midpoint, chunk_offset)}) {chunk_window} * {self._fade(chunk_offset, midpoint)}"
        return {f"{self.name}_mean": mean, f"{self.name}_in_lap": chunk_sum}

    def value(self, series: Series, position: str) -> str:
        """Return SQL for each row's smoothed value."""
        smoothed = f"{self.name}_in_lap"
        if series.longest > self._lap > 1:
            chunk_offset = f"{position} % {self._lap}"
            previous_chunk_sum = f"last(IF({chunk_offset} = {self._lap - 1}, {smoothed}, NULL)) IGNORE NULLS {series.earlier}"
            smoothed = f"{smoothed} + coalesce({previous_chunk_sum}, 0) * {self._fade(chunk_offset, -1)}"
        return f"IF({self.count} <= {self.period}, {self.name}_mean, {smoothed})"

    def of_last(self, series: Series, n_inputs: int) -> str:
        """Return SQL for the smoothed value computed from only the last ``n_inputs`` inputs."""
        n_warm_up = min(n_inputs, self.period)
        decay = 1 - self.weight
        n_exponential = n_inputs - n_warm_up
        weights = [self.weight * decay**age for age in range(n_exponential)] + [
            decay**n_exponential / n_warm_up
        ] * n_warm_up
        terms = (
            f"{weight!r}D * lag({self.source}, {age}) {series.in_order}"
            for age, weight in enumerate(weights)
        )
        return f"({' + '.join(terms)})"

    @property
    def _lap(self) -> int:
        return (
            1
            if self.weight == 1
            else math.ceil(_LAP_LOG_DECAY / -math.log1p(-self.weight))
        )

    def _fade(self, to_index: str | int, from_index: str | int) -> str:
        return f"pow({1 - self.weight!r}D, ({to_index}) - ({from_index}))"
