"""Layout and rendering of station-year charts."""

import math
from collections.abc import Mapping, Sequence
from copy import deepcopy
from functools import lru_cache

import numpy as np
import pandas as pd

from isotherm.rendering.canvas import Canvas
from isotherm.rendering.style import HEIGHT, CHART_LINES, WIDTH

# Plot area bounds in pixels. The title and legend go above it so they never cover a data point.
LEFT = 110
TOP = 110
RIGHT = WIDTH - 30
BOTTOM = HEIGHT - 150

_MARKER_RADIUS = 5
_MAX_TICKS = 8

# Above this magnitude, the y-axis is scaled by a power of ten, shown in the tick labels.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e5


def draw_charts(titles: pd.Series, years: pd.Series, points: pd.Series) -> pd.Series:
    """Render one PNG for each row in a batch."""
    canvases = map(deepcopy, map(lru_cache(blank_chart), years))
    return pd.Series(map(draw_chart, canvases, titles, points), dtype=object)


def blank_chart(year: int) -> Canvas:
    """Create the template shared by a year's charts: legend, month ticks and axis labels."""
    canvas = Canvas(WIDTH, HEIGHT)
    for index, line in enumerate(CHART_LINES):
        x, y = LEFT + 40 + index * 340, TOP - 28
        canvas.line([x, x + 60], [y, y], line.color, line.linestyle)
        canvas.dots([x + 30], [y], line.color, _MARKER_RADIUS)
        canvas.text(x + 72, y, line.label, anchor=0)
    for month, x in enumerate(months_to_x(np.arange(1, 13)), 1):
        canvas.box(x, BOTTOM, x, BOTTOM + 5, "k")
        canvas.text(x, BOTTOM + 54, f"{year:04d}-{month:02d}", upright=True)
    canvas.text((LEFT + RIGHT) // 2, HEIGHT - 26, "Month")
    canvas.text(22, (TOP + BOTTOM) // 2, "Temperature", upright=True)
    return canvas


def draw_chart(canvas: Canvas, title: str, points: Sequence[Mapping]) -> bytes:
    """Render a PNG from points with a ``metric``, ``month`` (1-12), ``value`` and band bounds."""
    points = sorted(points, key=lambda point: point["month"])
    values = [
        [point[field] for point in points]
        for field in ("value", "band_high", "band_low")
    ]
    values = np.nan_to_num(values)
    max_magnitude = np.abs(values).max(initial=0)
    exponent = (
        math.floor(math.log10(max_magnitude))
        if max_magnitude > _SCIENTIFIC_NOTATION_THRESHOLD
        else 0
    )
    values = values / 10.0**exponent
    ticks = compute_value_ticks(values.ravel())
    xs = months_to_x(np.array([point["month"] for point in points]))
    ys, tops, bottoms = values_to_y(values, ticks)
    indices_by_line = {
        line: indices
        for line in CHART_LINES
        if (
            indices := [
                i for i, point in enumerate(points) if point["metric"] == line.metric
            ]
        )
    }

    canvas.text(WIDTH // 2, 35, title, scale=3)
    _draw_axes(canvas, ticks, f"e{exponent}" if exponent else "")
    for line, indices in indices_by_line.items():
        canvas.band(xs[indices], tops[indices], bottoms[indices], f"pale {line.color}")
    for line, indices in indices_by_line.items():
        canvas.line(xs[indices], ys[indices], line.color, line.linestyle)
        canvas.dots(xs[indices], ys[indices], line.color, _MARKER_RADIUS)
    return canvas.to_png()


def compute_value_ticks(values: np.ndarray) -> np.ndarray:
    """Return evenly spaced, round-number ticks that cover the values with some padding."""
    low, high = (values.min(), values.max()) if len(values) else (0.0, 0.0)
    padding = max(0.03 * (high - low), 0.5)
    min_step = (high - low + 2 * padding) / _MAX_TICKS
    magnitude = 10.0 ** math.floor(math.log10(min_step))
    step = next(
        magnitude * factor
        for factor in (1, 2, 5, 10, 20)
        if magnitude * factor >= min_step
    )
    return step * np.arange(
        math.floor((low - padding) / step), math.ceil((high + padding) / step) + 1
    )


def months_to_x(months: np.ndarray) -> np.ndarray:
    """Convert month numbers to x pixel coordinates."""
    return np.rint(LEFT + (months - 0.5) * (RIGHT - LEFT) / 12).astype(int)


def values_to_y(values: np.ndarray, ticks: np.ndarray) -> np.ndarray:
    """Convert values to y pixel coordinates on an axis spanning the first to the last tick."""
    return np.rint(np.interp(values, ticks[[0, -1]], [BOTTOM, TOP])).astype(int)


def _draw_axes(canvas: Canvas, ticks: np.ndarray, label_suffix: str) -> None:
    for tick, y in zip(ticks, values_to_y(ticks, ticks)):
        canvas.box(LEFT, y, RIGHT, y, "grid")
        canvas.text(LEFT - 8, y, f"{tick:.6g}{label_suffix}", anchor=1)
    canvas.box(LEFT, TOP, LEFT, BOTTOM, "k")
    canvas.box(LEFT, BOTTOM, RIGHT, BOTTOM, "k")
