"""Batch text encoding with a ``tokenizers`` tokenizer, encoding each distinct word only once.

Byte-level BPE never merges across the space before a word, so texts are split there and the token ids of each
distinct segment are reused for all its occurrences. Simple words are encoded with ``tiktoken``, which applies the
tokenizer's own merges several times faster. The resulting ids match those from tokenizing the full texts.
"""

import json
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from callweave.llm.arrays import lengths_to_offsets, concat_ranges
from callweave.llm.texts import Texts, byte_class

# The byte-level BPE pre-tokenization pattern, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_NON_SPACE_LEAD_BYTES = {*range(0x21, 0x7F), *range(0xC3, 0xE0)}
# The libraries may use different Unicode versions, so they can disagree on characters longer than two bytes.
_WIDE_CHAR_LEAD_BYTES = set(range(0xE0, 0x100))
_MAX_ORDINARY_BYTES = 64


class Vocabulary(NamedTuple):
    """A tokenizer's JSON ``definition``, plus its token-to-id mapping ``ranks`` if it is a plain byte-level BPE."""

    definition: str
    ranks: dict[bytes, int] | None

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a tokenizer file. The file only needs to exist on the driver."""
        definition = Path(path).read_text(encoding="utf-8")
        return cls(definition, _merge_ranks(json.loads(definition)))


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in spec["added_tokens"]
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    remapped_bytes = [value for value in range(256) if value not in _PRINTABLE_BYTES]
    byte_decoder = {256 + index: value for index, value in enumerate(remapped_bytes)}
    added_tokens = {token["content"] for token in spec["added_tokens"]}
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if token not in added_tokens
    }


class Encoder:
    """Encodes texts as token ids, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str, ranks: dict[bytes, int] | None) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks:
            self._merger = tiktoken.Encoding(
                "words",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(
                list(ranks.values()), list(map(len, ranks))
            ).astype(np.int64)
            added_lead_bytes = {
                token.content.encode()[0]
                for token in self._tokenizer.get_added_tokens_decoder().values()
            }
            self._begins_word = byte_class(_NON_SPACE_LEAD_BYTES - added_lead_bytes)
            self._unusual = byte_class(_WIDE_CHAR_LEAD_BYTES | added_lead_bytes)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Texts must be valid UTF-8."""
        if self._merger is None or not len(texts.data):
            return self._encode_each(texts)
        is_word_boundary = np.append(
            (texts.data[:-1] == ord(" ")) & texts.is_in(self._begins_word)[1:],
            [False, False],
        )
        is_word_boundary[texts.offsets[1:] - 1] = False
        is_split_point = is_word_boundary.copy()
        is_split_point[texts.offsets] = True
        split_offsets = np.flatnonzero(is_split_point)
        segments, codes = Texts(texts.data, split_offsets).distinct()

        is_simple_word = np.zeros(len(segments), bool)
        is_simple_word[codes] = is_word_boundary[split_offsets[:-1]]
        is_simple_word &= segments.lengths <= _MAX_ORDINARY_BYTES
        is_simple_word &= ~np.logical_or.reduceat(
            segments.is_in(self._unusual), segments.offsets[:-1]
        )
        word_indices = np.flatnonzero(is_simple_word)
        fallback_indices = np.flatnonzero(~is_simple_word)
        word_ids, word_offsets = self._encode_words(segments.take(word_indices))
        fallback_ids, fallback_offsets = self._encode_each(
            segments.take(fallback_indices)
        )

        starts, counts = np.zeros((2, len(segments)), np.int64)
        starts[word_indices], counts[word_indices] = word_offsets[:-1], np.diff(
            word_offsets
        )
        starts[fallback_indices], counts[fallback_indices] = fallback_offsets[
            :-1
        ] + len(word_ids), np.diff(fallback_offsets)
        ids = np.append(word_ids, fallback_ids)[
            concat_ranges(starts[codes], counts[codes])
        ]
        return (
            ids,
            lengths_to_offsets(counts[codes])[
                np.searchsorted(split_offsets, texts.offsets)
            ],
        )

    def _encode_words(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words as one string, then recover the word offsets from token byte lengths."""
        ids = self._merger.encode_to_numpy(words.data.tobytes().decode())
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), words.offsets
        )

    def _encode_each(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = (text.decode() for text in texts.to_arrow().to_pylist())
        encoded = [
            self._tokenizer.encode(string, add_special_tokens=False).ids
            for string in strings
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), lengths_to_offsets(
            np.fromiter(map(len, encoded), int)
        )
