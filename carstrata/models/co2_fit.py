"""Least absolute deviations regression of CO2 on fuel consumption, robust to entry errors and placeholder values.

The mean absolute error is convex in intercept and slope, so it is minimised with a cutting-plane method. Each pass
over the points evaluates several lines, and the signs of each line's residuals rule out half of the (intercept, slope)
plane. The remaining feasible polygon holds the lines that could still be significantly better than the current best.
Once it is empty, that line is provably within tolerance of the optimum; this takes only a few passes.
"""

import math
import sys
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carstrata.functions.aggregates import sums
from carstrata.functions.classify import fuel_type
from carstrata.operators.rules import filter_valid_rows
from carstrata.storage.scratch import materialize

RELATIVE_TOLERANCE = Fraction(1, 500)
ABSOLUTE_TOLERANCE = Fraction(1, 10**7)

_RESULT_SCHEMA = pa.schema(
    {
        "tipo_di_alimentazione": pa.string(),
        "n_records": pa.int64(),
        "intercept": pa.float64(),
        "slope": pa.float64(),
        "mean_abs_error": pa.float64(),
    }
)
# Candidate lines are taken at the polygon's centre and at these fractions of the distance to each vertex.
_TRIAL_STEPS = (Fraction(1, 8), Fraction(1, 2))

Line = tuple[Fraction, Fraction]


def fit_co2_lines(records: DataFrame) -> DataFrame:
    """Return the fitted line and its error per fuel type, using valid records with positive consumption and CO2."""
    x = F.col("consumo_misto_wltp_l100km")
    y = F.col("emissioni_co2_gkm")
    valid_records = filter_valid_rows(records).filter((x > 0) & (y > 0))
    points = materialize(
        valid_records.groupBy(fuel_type(), x.alias("x"), y.alias("y")).agg(
            F.count("*").alias("n")
        )
    )
    stats = points.groupBy("tipo_di_alimentazione").agg(
        *sums("n"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.max("y").alias("max_y"),
    )
    searches = {
        row.tipo_di_alimentazione: _CuttingPlaneSearch(row)
        for row in stats.collect()
        if row.min_x < row.max_x
    }
    while candidates := [
        (fuel, s.n_records, *line)
        for fuel, s in searches.items()
        for line in s.next_trials()
    ]:
        for result in _evaluate_lines(points, candidates):
            searches[result.tipo_di_alimentazione].learn(result)
    fits = [search.best.asDict() for search in searches.values()]
    return records.sparkSession.createDataFrame(
        pa.Table.from_pylist(fits, _RESULT_SCHEMA)
    )


def _evaluate_lines(
    points: DataFrame, candidates: list[tuple[str, int, float, float]]
) -> list[Row]:
    """Compute each line's mean absolute error and the means of its residual sign, sign * x and sign * y."""
    columns = ["tipo_di_alimentazione", "n_records", "intercept", "slope"]
    lines = points.sparkSession.createDataFrame(
        pa.table(list(zip(*candidates, strict=True)), columns)
    )
    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    sign = F.signum(residual)
    terms = {
        "mean_abs_error": F.abs(residual),
        "sign": sign,
        "sign_x": sign * F.col("x"),
        "sign_y": sign * F.col("y"),
    }
    # Divide before summing to avoid overflow on extreme values.
    means = [
        F.sum(F.col("n") / F.col("n_records") * term).alias(name)
        for name, term in terms.items()
    ]
    # Safe to broadcast: there are only a few lines per vertex of each fuel type's polygon, regardless of data size.
    return sorted(
        points.join(F.broadcast(lines), "tipo_di_alimentazione")
        .groupBy(*columns)
        .agg(*means)
        .collect()
    )


class _CuttingPlaneSearch:
    """Tracks one fuel type's best line and the feasible polygon of lines that could beat it, in exact fractions."""

    def __init__(self, stats: Row):
        self.n_records = stats.n
        self.best: Row | None = None
        self._tried: set[tuple[float, float]] = set()
        # No residual of the optimal line can exceed the total absolute error of the line y = 0.
        y_bound = Fraction(stats.max_y) * (stats.n + 1)
        min_x = Fraction(stats.min_x)
        max_x = Fraction(stats.max_x)
        self._corners: list[Line] = []
        for y_left, y_right in (
            (-y_bound, -y_bound),
            (y_bound, -y_bound),
            (y_bound, y_bound),
            (-y_bound, y_bound),
        ):
            slope = (y_right - y_left) / (max_x - min_x)
            self._corners.append((y_left - slope * min_x, slope))

    def next_trials(self) -> list[tuple[float, float]]:
        """Return new candidate lines across the polygon, or none once it is empty or too small for double precision."""
        if not self._corners:
            return []
        centre = tuple(sum(coords) / len(coords) for coords in zip(*self._corners))
        lines = [
            centre,
            *(
                _interpolate(centre, vertex, step)
                for vertex in self._corners
                for step in _TRIAL_STEPS
            ),
        ]
        candidates = {
            (_clamp_to_double(intercept), _clamp_to_double(slope))
            for intercept, slope in lines
        } - self._tried
        self._tried |= candidates
        return sorted(candidates)

    def learn(self, result: Row) -> None:
        """Update the best fit from an evaluated line, and prune lines that can't improve on it beyond the tolerance."""
        if not all(
            map(math.isfinite, (result.mean_abs_error, result.sign_x, result.sign_y))
        ):
            return
        if self.best is None or result.mean_abs_error < self.best.mean_abs_error:
            self.best = result
        target_error = (Fraction(self.best.mean_abs_error) - ABSOLUTE_TOLERANCE) / (
            1 + RELATIVE_TOLERANCE
        )
        sign = Fraction(result.sign)
        sign_x = Fraction(result.sign_x)
        sign_y = Fraction(result.sign_y)
        # With the residual signs fixed, the error is linear in intercept and slope and a lower bound on the true error.
        excess_errors = [
            sign_y - intercept * sign - slope * sign_x - target_error
            for intercept, slope in self._corners
        ]
        self._corners = (
            _clip_polygon(self._corners, excess_errors) if target_error > 0 else []
        )


def _clip_polygon(vertices: list[Line], values: list[Fraction]) -> list[Line]:
    """Clip a convex polygon to the half-plane where a linear function, given by its vertex values, is negative."""
    clipped = []
    for i, vertex in enumerate(vertices):
        if (values[i - 1] < 0) != (values[i] < 0):
            clipped.append(
                _interpolate(
                    vertices[i - 1], vertex, values[i - 1] / (values[i - 1] - values[i])
                )
            )
        if values[i] < 0:
            clipped.append(vertex)
    return clipped


def _interpolate(start: Line, end: Line, step: Fraction) -> Line:
    return start[0] + step * (end[0] - start[0]), start[1] + step * (end[1] - start[1])


def _clamp_to_double(value: Fraction) -> float:
    return float(max(-sys.float_info.max, min(value, sys.float_info.max)))
