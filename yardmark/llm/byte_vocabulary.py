"""Lookup tables and pre-tokenization for a byte-level BPE tokenizer."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

LETTER, DIGIT, OTHER, BLANK = range(4)

# English contraction suffixes that byte-level tokenizers split into separate words.
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")

# The start of a whitespace run is always a word boundary, regardless of the surrounding text.
_WORD_END = re.compile(r"(?<=\S)[ \t\r\n]")

# Unicode has no letters, digits or whitespace beyond its first four planes.
_NUM_CLASSIFIED_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class ByteVocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    For each token id, ``spellings`` holds its bytes, ``made_at`` its merge rank (-1 for a single byte)
    and ``parts`` the pair of tokens it was merged from.
    """

    spellings: list[bytes]
    made_at: list[int]
    parts: dict[int, tuple[int, int]]
    ranks: dict[tuple[int, int], int]
    specials: dict[str, int]
    classes: np.ndarray

    @classmethod
    def load(cls, path: Path) -> ByteVocabulary:
        """Load a ``tokenizers`` file. Raises ``ValueError`` for unsupported settings that affect the encoding."""
        config = json.loads(path.read_text(encoding="utf-8"))
        _require_plain_byte_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        token_bytes = [b""] * (max([*vocab.values(), *specials.values()]) + 1)
        for token, token_id in {**vocab, **specials}.items():
            token_bytes[token_id] = (
                token.encode()
                if token in specials
                else token.translate(alphabet).encode("latin-1")
            )
        token_ranks, merges = [-1] * len(token_bytes), {}
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merged_id = vocab[left + right]
            if merged_id in merges or any(
                len(part) > 1 and vocab[part] not in merges for part in (left, right)
            ):
                raise ValueError(
                    "Every token must be made by one merge of earlier tokens."
                )
            token_ranks[merged_id], merges[merged_id] = rank, (
                vocab[left],
                vocab[right],
            )
        pair_ranks = {
            pair: token_ranks[merged_id] for merged_id, pair in merges.items()
        }
        return cls(
            token_bytes, token_ranks, merges, pair_ranks, specials, _character_classes()
        )

    def reachable_tokens(self) -> dict[bytes, int]:
        """Return a bytes-to-id mapping of the tokens BPE can emit, i.e. those that encode to themselves."""
        regular_ids = set(range(len(self.spellings))) - set(self.specials.values())
        reachable = {
            token_id for token_id in regular_ids if len(self.spellings[token_id]) == 1
        }
        for merged_id, (left, right) in self.parts.items():
            if (
                left in reachable
                and right in reachable
                and self.stay_apart(left, right, self.made_at[merged_id])
            ):
                reachable.add(merged_id)
        return {self.spellings[token_id]: token_id for token_id in reachable}

    def stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked before ``rank_limit`` crosses the boundary between two adjacent tokens.

        Undoes the merges that built the tokens in reverse order, checking that the pair exposed at the
        boundary does not take priority over the merge just undone. Ties go to the leftmost merge.
        """
        while self.ranks.get((left, right), math.inf) >= rank_limit:
            if self.made_at[left] > self.made_at[right]:
                rank_limit = self.made_at[left]
                left = self.parts[left][1]
            elif self.made_at[right] >= 0:
                rank_limit = self.made_at[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def split(self, texts: list[str]) -> pa.LargeListArray:
        """Pre-tokenize each text into UTF-8 words: special tokens, contractions and runs of one character class.

        The last whitespace character before a word is split from its run, and prefixes the word if it is a space.
        """
        joined = "".join(texts)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        classes = self.classes.take(code_points, mode="clip")
        text_offsets = np.cumsum([0, *map(len, texts)])
        special_spans = self._special_spans(joined, text_offsets)
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[
            [*text_offsets, *(offset for span in special_spans for offset in span)]
        ] = True

        precedes_word = (
            (classes[:-1] == BLANK) & (classes[1:] != BLANK) & ~is_hard_boundary[1:-1]
        )
        is_word_start = is_hard_boundary.copy()
        is_word_start[1:-1] |= (classes[:-1] != classes[1:]) & ~(
            precedes_word & (code_points[:-1] == ord(" "))
        )
        is_word_start[:-2] |= precedes_word
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_word_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False

        data = joined.encode()
        word_starts = np.flatnonzero(is_word_start)
        offsets = np.append(
            np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
        )[word_starts]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(word_starts, text_offsets), words
        )

    def stretches(self, text: str, chunk_size: int) -> Iterator[str]:
        """Yield chunks of a text, splitting at the first word boundary after every ``chunk_size`` characters.

        The chunks pre-tokenize to the same words as the full text.
        """
        start = 0
        match = _WORD_END.search(text, chunk_size)
        while match:
            end = match.start()
            if any(
                token in text[max(end - len(token) + 1, 0) : end + len(token) - 1]
                for token in self.specials
            ):
                match = _WORD_END.search(text, end + 1)
            else:
                yield text[start:end]
                start = end
                match = _WORD_END.search(text, end + chunk_size)
        yield text[start:]

    def _special_spans(
        self, joined: str, text_offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        present = sorted(
            (special for special in self.specials if special in joined),
            key=len,
            reverse=True,
        )
        if not present:
            return []
        pattern = re.compile("|".join(map(re.escape, present)))
        return [
            match.span()
            for start, end in pairwise(text_offsets)
            for match in pattern.finditer(joined, start, end)
        ]


def _require_plain_byte_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_settings = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(setting) for setting in unsupported_settings)
        or any(
            token[setting]
            for token in config["added_tokens"]
            for setting in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space or word marks."
        )


def _byte_alphabet() -> dict[int, int]:
    """Return a translation table from vocabulary characters to bytes.

    Visible bytes represent themselves; the rest are assigned code points starting at 256.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))


def _character_classes() -> np.ndarray:
    """Classify each code point by probing ``tokenizers``, whose Unicode version differs from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    text = "".join(
        "!" if 0xD800 <= code < 0xE000 else chr(code)
        for code in range(_NUM_CLASSIFIED_CODE_POINTS)
    )
    classes = np.empty(len(text), np.uint8)
    for _, (start, end) in split(text):
        examples = {LETTER: "a", DIGIT: "1", OTHER: "!"}.items()
        classes[start:end] = next(
            (kind for kind, char in examples if len(split(char + text[end - 1])) == 1),
            BLANK,
        )
    classes[ord(" ")] = BLANK
    return classes
