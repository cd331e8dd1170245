"""Where a byte-level BPE tokenizer cuts a text into pieces before it merges bytes.

Many texts are cut at once: they are joined with a mark between them, and the rule is
applied to arrays of character classes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer

#: Classes of characters as the rule sees them.
END, LETTER, NUMBER, SYMBOL, SPACE = 0, 1, 2, 3, 4
MARK = "\0"


class PieceRule:
    """The piece rule of one tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.spec = json.loads(self.tokenizer.to_str())
        split, model = self.spec["pre_tokenizer"] or {}, self.spec["model"]
        if (
            split.get("type") != "ByteLevel"
            or not split.get("use_regex", True)
            or split["add_prefix_space"]
            or self.spec["normalizer"]
            or model["type"] != "BPE"
            or model.get("ignore_merges")
        ):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
        #: Ids of the strings that are one token wherever they stand in a text.
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self._class_of = np.full(0x110000, 255, np.uint8)
        self._class_of[0] = SYMBOL

    def split_special(self, text: str | None) -> list[str]:
        """The text's parts: ordinary text and special tokens in turn."""
        if not text:
            return [""]
        return self._special.split(text) if self.special else [text]

    def join(self, texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray]:
        """The texts with a mark after each, where the marks are, and where pieces begin.

        Every mark is a piece of its own.
        """
        joined = MARK.join(texts) + MARK
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        marks = np.cumsum([len(t) + 1 for t in texts]) - 1
        return joined, marks, self._cuts(points, marks)

    def _classes(self, points: np.ndarray) -> np.ndarray:
        """Classes of code points; unknown ones are tried out on the tokenizer itself."""
        classes = self._class_of[points]
        if (classes == 255).any():
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[classes == 255]).tolist():
                joins = [k for k, probe in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!"))
                         if len(cut(probe + chr(point))) == 1]
                self._class_of[point] = joins[0] if joins else SPACE
            classes = self._class_of[points]
        return classes

    def _cuts(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where pieces begin, by character; ends: places of the marks between texts.

        A piece is a run of one class with one blank before it. Of white space before a
        word the last character stands apart. English contractions are pieces.
        """
        kind = self._classes(points)
        kind[ends] = END
        before = np.concatenate(([END], kind[:-1])).astype(np.uint8)
        after = np.concatenate((kind[1:], [END])).astype(np.uint8)
        blank_before = np.concatenate(([False], points[:-1] == 32))
        in_word = (kind != SPACE) & (kind != END)
        cuts = np.where(
            in_word,
            (kind != before) & ~blank_before,
            (before != SPACE) | (kind == END) | ((after != SPACE) & (after != END)),
        )
        marks = np.flatnonzero((points == 39) & cuts)
        if marks.size:
            padded = np.concatenate((points, [0, 0, 0]))
            first, second = padded[marks + 1], padded[marks + 2]
            short = np.isin(first, [ord(c) for c in "stmd"])
            long = np.zeros(len(marks), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (first == ord(a)) & (second == ord(b))
            cuts[marks[short | long] + 1] = False
            cuts[marks[short] + 2] = True
            cuts[marks[long] + 3] = True
        return cuts
