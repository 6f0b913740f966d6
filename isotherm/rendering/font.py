"""A 5x8 bitmap font covering the characters used in charts."""

import numpy as np

_GLYPH_SHEETS = {
    "0123456789+-.": """
        .###. ..#.. .###. ####. ...#. ##### ..##. ##### .###. .###. ..... ..... .....
        #...# .##.. #...# ....# ..##. #.... .#... ....# #...# #...# ..#.. ..... .....
        #...# ..#.. ....# ....# .#.#. ####. #.... ...#. #...# #...# ..#.. ..... .....
        #...# ..#.. ...#. .###. #..#. ....# ####. ..#.. .###. .#### ##### .###. .....
        #...# ..#.. ..#.. ....# ##### ....# #...# .#... #...# ....# ..#.. ..... .....
        #...# ..#.. .#... ....# ...#. #...# #...# .#... #...# ...#. ..#.. ..... .....
        .###. .###. ##### ####. ...#. .###. .###. .#... .###. .##.. ..... ..... ..#..
        ..... ..... ..... ..... ..... ..... ..... ..... ..... ..... ..... ..... .....
    """,
    ":() AMSTacde": """
        ..... ...#. .#... ..... .###. #...# .#### ##### ..... ..... ....# .....
        ..... ..#.. ..#.. ..... #...# ##.## #.... ..#.. ..... ..... ....# .....
        ..#.. .#... ...#. ..... #...# #.#.# #.... ..#.. .###. .#### .#### .###.
        ..... .#... ...#. ..... ##### #.#.# .###. ..#.. ....# #.... #...# #...#
        ..... .#... ...#. ..... #...# #...# ....# ..#.. .#### #.... #...# #####
        ..#.. ..#.. ..#.. ..... #...# #...# ....# ..#.. #...# #.... #...# #....
        ..... ...#. .#... ..... #...# #...# ####. ..#.. .#### .#### .#### .###.
        ..... ..... ..... ..... ..... ..... ..... ..... ..... ..... ..... .....
    """,
    "ghimnoprstuv": """
        ..... #.... ..#.. ..... ..... ..... ..... ..... ..... .#... ..... .....
        ..... #.... ..... ..... ..... ..... ..... ..... ..... .#... ..... .....
        .#### ####. .##.. ##.#. ####. .###. ####. #.##. .#### ####. #...# #...#
        #...# #...# ..#.. #.#.# #...# #...# #...# ##..# #.... .#... #...# #...#
        #...# #...# ..#.. #.#.# #...# #...# #...# #.... .###. .#... #...# #...#
        .#### #...# ..#.. #.#.# #...# #...# #...# #.... ....# .#..# #...# .#.#.
        ....# #...# .###. #.#.# #...# .###. ####. #.... ####. ..##. .#### ..#..
        .###. ..... ..... ..... ..... ..... #.... ..... ..... ..... ..... .....
    """,
}

_GLYPHS = {
    character: np.array([[pixel == "#" for pixel in f"{row}."] for row in rows])
    for characters, sheet in _GLYPH_SHEETS.items()
    for character, *rows in zip(characters, *map(str.split, sheet.strip().splitlines()))
}


def render_text_mask(text: str, scale: int) -> np.ndarray:
    """Rasterize a line of text into a boolean pixel mask."""
    mask = np.hstack([_GLYPHS[character] for character in text])
    return mask.repeat(scale, axis=0).repeat(scale, axis=1)
