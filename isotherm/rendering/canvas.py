"""A minimal indexed-color canvas that draws lines, dots, bands and text and encodes to PNG."""

import struct
import zlib
from collections.abc import Sequence

import numpy as np

from isotherm.rendering.font import render_text_mask
from isotherm.rendering.style import COLORS, DASH_PATTERNS

_PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
_BITS_PER_PIXEL = 4
_PALETTE_IMAGE = 3
_PALETTE_INDICES = {name: index for index, name in enumerate(COLORS)}


class Canvas:
    """A raster image with pixel coordinates measured from the top-left corner."""

    def __init__(self, width: int, height: int):
        self.pixels = np.zeros((height, width), np.uint8)

    def box(self, left: int, top: int, right: int, bottom: int, color: str) -> None:
        """Fill a rectangle with inclusive bounds."""
        self.pixels[top : bottom + 1, left : right + 1] = _PALETTE_INDICES[color]

    def dots(
        self, xs: Sequence[float], ys: Sequence[float], color: str, radius: int
    ) -> None:
        """Draw a filled circle at each point."""
        dy, dx = np.mgrid[-radius : radius + 1, -radius : radius + 1]
        circle_mask = dx**2 + dy**2 <= radius**2 + radius // 2
        rows = np.rint(ys).astype(int)[:, None] + dy[circle_mask]
        columns = np.rint(xs).astype(int)[:, None] + dx[circle_mask]
        self.pixels[rows, columns] = _PALETTE_INDICES[color]

    def line(
        self, xs: Sequence[float], ys: Sequence[float], color: str, style: str
    ) -> None:
        """Draw a polyline by sampling it at one-pixel steps and skipping the dash pattern's gaps."""
        vertex_distances = np.concatenate(
            [[0], np.hypot(np.diff(xs), np.diff(ys)).cumsum()]
        )
        dash_bounds = np.cumsum(DASH_PATTERNS[style])
        sample_distances = np.arange(vertex_distances[-1])
        stroke_distances = sample_distances[
            np.searchsorted(
                dash_bounds, sample_distances % dash_bounds[-1], side="right"
            )
            % 2
            == 0
        ]
        self.dots(
            np.interp(stroke_distances, vertex_distances, xs),
            np.interp(stroke_distances, vertex_distances, ys),
            color,
            radius=1,
        )

    def band(
        self, xs: np.ndarray, tops: np.ndarray, bottoms: np.ndarray, color: str
    ) -> None:
        """Fill the area between two polylines whose vertices share the same x coordinates."""
        columns = np.arange(xs[0], xs[-1] + 1)
        top, bottom = (np.interp(columns, xs, ys).astype(int) for ys in (tops, bottoms))
        heights = (bottom - top).clip(0)
        rows = np.arange(heights.sum()) + (bottom - heights.cumsum()).repeat(heights)
        self.pixels[rows, columns.repeat(heights)] = _PALETTE_INDICES[color]

    def text(
        self,
        x: int,
        y: int,
        text: str,
        anchor: float = 0.5,
        scale: int = 2,
        upright: bool = False,
    ) -> None:
        """Draw text centered on ``y``; ``anchor`` 0 left-aligns it at ``x`` and 1 right-aligns it."""
        mask = np.rot90(render_text_mask(text, scale), upright)
        height, width = mask.shape
        top = y - height // 2
        left = max(0, x - int(width * anchor))
        self.pixels[top : top + height, left : left + width][mask] = _PALETTE_INDICES[
            "k"
        ]

    def to_png(self) -> bytes:
        """Encode the image as PNG bytes."""
        height, width = self.pixels.shape
        # Each scanline is a filter type byte (0 = none) followed by pixels packed two per byte.
        scanlines = np.zeros((height, 1 + width // 2), np.uint8)
        scanlines[:, 1:] = (
            self.pixels[:, 0::2] << _BITS_PER_PIXEL | self.pixels[:, 1::2]
        )
        chunks = {
            b"IHDR": struct.pack(
                ">IIBB3x", width, height, _BITS_PER_PIXEL, _PALETTE_IMAGE
            ),
            b"PLTE": bytes(channel for color in COLORS.values() for channel in color),
            b"IDAT": zlib.compress(scanlines.tobytes(), level=3),
            b"IEND": b"",
        }
        return _PNG_SIGNATURE + b"".join(
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
            for chunk_type, data in chunks.items()
        )
