"""Texts as Spark sends them to Python: words, and parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

#: Characters of text worked on at once; one longer text makes a part of its own.
PART_CHARS = 4_000_000
#: Lower-cases A-Z and blanks every ASCII character but letters and digits.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return text.encode().translate(_TO_WORDS).split() if isinstance(text, str) else []


def parts(texts: pd.Series, limit: int = PART_CHARS) -> Iterator[list[str]]:
    """Consecutive parts of a column of texts; null becomes the empty text."""
    part: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
