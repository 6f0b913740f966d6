"""Chart dimensions, colors and line styles."""

from typing import NamedTuple


class ChartLine(NamedTuple):
    """A plotted series, with its color and line style in Matplotlib shorthand."""

    metric: str
    label: str
    color: str
    linestyle: str


# The three series on every chart. The temperature range is stored but not plotted.
CHART_LINES = (
    ChartLine("average_temperature", "Average Temperature", "b", "-"),
    ChartLine("mode_temperature", "Mode Temperature", "r", "--"),
    ChartLine("median_temperature", "Median Temperature", "g", "-."),
)

WIDTH, HEIGHT = 1200, 800

# RGB palette; the first entry is the background color.
COLORS = {
    "w": (255, 255, 255),
    "k": (0, 0, 0),
    "b": (0, 0, 255),
    "r": (255, 0, 0),
    "g": (0, 128, 0),
    "pale b": (204, 204, 255),
    "pale r": (255, 204, 204),
    "pale g": (204, 230, 204),
    "grid": (225, 225, 225),
}

# Alternating dash and gap lengths, in pixels, for each line style.
DASH_PATTERNS = {"-": (1,), "--": (12, 8), "-.": (16, 6, 2, 6)}
