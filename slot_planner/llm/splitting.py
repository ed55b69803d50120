"""Pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

Which characters count as letters or digits depends on the Unicode version, which may differ between
the ``regex`` package and tiktoken. Token ids must match those used when the model is served, so
characters on which the libraries disagree are substituted before matching, and the pieces are sliced
from the original text. tiktoken is only queried once, for its character classes; it never processes input text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# Substitutes for letters, digits and other characters. Each has the same class in every Unicode version.
CHAR_CLASS_SUBSTITUTES = {
    r"\p{L}+": "\N{HEBREW LETTER ALEF}",
    r"\p{N}+": "\N{ARABIC-INDIC DIGIT ZERO}",
}
UNASSIGNED = "\uffff"


class RegexSplitter:
    """Splits texts into the matches of ``pattern``, which must not have capturing groups."""

    def __init__(self, pattern: str) -> None:
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")
        self.stand_ins = _build_char_substitutions()
        self.disputed = f"[{UNASSIGNED}{''.join(map(chr, sorted(self.stand_ins)))}]"

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the UTF-8 encoded pieces of each text."""
        substitution_mask = pc.match_substring_regex(texts, self.disputed).to_pylist()
        pieces = [
            (
                self._split_by_stand_ins(text)
                if needs_substitution
                else self.pattern.findall(text)
            )
            for text, needs_substitution in zip(texts.to_pylist(), substitution_mask)
        ]
        return pa.array(pieces, pa.list_(pa.binary()))

    def _split_by_stand_ins(self, text: str) -> list[str]:
        return [
            text[match.start() : match.end()]
            for match in self.pattern.finditer(text.translate(self.stand_ins))
        ]


def _build_char_substitutions() -> dict[int, str]:
    """Map each code point that ``regex`` and tiktoken classify differently to a substitute of its tiktoken class."""
    all_characters = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    substitutions: dict[int, str] = {}
    for character_class, substitute in CHAR_CLASS_SUBSTITUTES.items():
        # With no merges, the token ids are just the bytes of the matched characters.
        probe = tiktoken.Encoding(
            "probe",
            pat_str=character_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        expected = set(map(ord, bytes(probe.encode_ordinary(all_characters)).decode()))
        actual = set(map(ord, "".join(regex.findall(character_class, all_characters))))
        substitutions = (
            dict.fromkeys(actual - expected, UNASSIGNED)
            | substitutions
            | dict.fromkeys(expected - actual, substitute)
        )
    return substitutions
