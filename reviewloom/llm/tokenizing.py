"""Encode text as token ids using a ``tokenizers`` vocabulary file.

Most words in a corpus are repeats. Texts are split at boundaries that no token can span, and each worker tokenizes
only the words missing from its cache, which gives the same ids several times faster. Uncached alphabetic words go
directly to the tokenizer's model, since normalization and pre-tokenization cost more than the encoding itself.
"""

import json
import os
import re
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain, count, product, repeat
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reviewloom.llm.batches import flatten_text_bytes, to_binary

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 2**20
MAX_CACHED_BYTES = 2**24
WORDS_PER_CALL = 2048

# Covers each kind of word boundary and its edge cases. If encoding this word by word changes the result,
# e.g. because the tokenizer adds a prefix to its input, fall back to encoding whole texts.
PROBE = "It's one,  of the two.\nSo... we'll\tgo 12 34 \n\n  New York, naïve  x.y e.g., (z) of the.com \r\nend. "
# Latin letters, none of which is a combining character.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder of the vocabulary files")
    return str(Path(folder) / name)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast
    n_ids: int
    end_id: int

    @classmethod
    def load(cls, spark: SparkSession, path: str, end_id: int) -> "Vocabulary":
        """Read the vocabulary file on the driver. Its size is independent of the corpus, so it is broadcast."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        n_ids = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        return cls(
            spark.sparkContext.broadcast({"json": tokenizer_json}), n_ids, end_id
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts inside a task, returning the concatenated token ids and the per-text offsets.

        ``end_id`` is appended to each text. No other special tokens are added, and nothing is truncated or padded.
        """
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        worker_state = self.definition.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = WordEncoder(worker_state["json"])
        ids, offsets = worker_state["encoder"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@dataclass(frozen=True)
class PlainWords:
    """A pattern for words that reach the tokenizer's model unsplit, and a translation table for their characters."""

    pattern: re.Pattern
    spelling: list[str]

    @classmethod
    def of(cls, tokenizer: Tokenizer, config: dict) -> "PlainWords | None":
        """Build from the tokenizer's preprocessing steps; return None unless they map each letter independently."""

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if config["normalizer"]
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        steps = config["normalizer"], config["pre_tokenizer"]
        if not config["pre_tokenizer"] or not all(map(_preserves_letter_runs, steps)):
            return None
        if any(
            token["normalized"] or re.fullmatch(r"[\w\s]+", token["content"])
            for token in config["added_tokens"]
        ):
            return None
        letter_map = {
            letter: pieces[0]
            for letter in LETTERS
            if len(pieces := pre_tokenize(letter)) == 1
        }
        prefix_map = {
            prefix: pieces[0].removesuffix("a")
            for prefix in " \n"
            if len(pieces := pre_tokenize(prefix + "a")) == 1
        }
        translation_table = list(
            map(
                (letter_map | prefix_map).get,
                map(chr, range(ord(LETTERS[-1]) + 1)),
                repeat(""),
            )
        )
        all_pairs = "".join(chain.from_iterable(product(letter_map, repeat=2)))
        probes = [all_pairs, *map("".join, product(prefix_map, letter_map))]
        if any(
            pre_tokenize(probe) != [probe.translate(translation_table)]
            for probe in probes
        ):
            return None
        return cls(
            re.compile(f"(?:{'|'.join(prefix_map)})?[{''.join(letter_map)}]+"),
            translation_table,
        )


def _preserves_letter_runs(step: dict | None) -> bool:
    """Return whether a normalizer or pre-tokenizer is of a type known to have no word-specific rules."""
    match step:
        case {"normalizers": steps} | {"pretokenizers": steps}:
            return all(map(_preserves_letter_runs, steps))
        case {"type": "Replace", "pattern": pattern}:
            return pattern == {"Regex": r"\s+"}
        case {"type": "Split", "pattern": {"Regex": pattern}}:
            alternatives = [
                branch
                for branch in pattern.split("|")
                if not re.fullmatch("'[a-z]+", branch)
            ]
            return alternatives[:1] in ([r"[\p{L}]+"], [r"\p{L}+"], [r" ?\p{L}+"])
    return step is None or step["type"] in ("NFC", "Lowercase", "ByteLevel")


class WordEncoder:
    """Encodes texts word by word, using a bounded cache of each word's token ids."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        config = json.loads(tokenizer_json)
        self.plain_words = PlainWords.of(self.tokenizer, config)
        self.cuts_words = config["pre_tokenizer"] is not None
        expected_ids = self.tokenizer.encode(PROBE, add_special_tokens=False).ids
        self.cuts_words &= self.encode(pa.array([PROBE]))[0].tolist() == expected_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_text_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary(data, word_offsets).dictionary_encode()
        slots = self._slots_of(words.dictionary.to_numpy(zero_copy_only=False))
        cached_ids = pa.LargeListArray.from_arrays(
            self.bounds[: len(self.slots) + 1], self.ids
        )
        ids = cached_ids.take(slots).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.ids, self.bounds, self.n_bytes = (
            np.zeros(0, ID_TYPE),
            np.zeros(1, np.int64),
            0,
        )

    def _slots_of(self, words: np.ndarray) -> np.ndarray:
        """Return the cache slots of the given distinct words, encoding and caching any misses."""
        if len(self.slots) > MAX_CACHED_WORDS or self.n_bytes > MAX_CACHED_BYTES:
            self._forget()
        slots = np.fromiter(
            map(self.slots.get, words, repeat(-1)), np.int64, len(words)
        )
        miss_indices = np.flatnonzero(slots < 0)
        for start in range(0, len(miss_indices), WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + WORDS_PER_CALL]
            texts = np.array(
                [word.decode(errors="replace") for word in words[batch_indices]], object
            )
            is_plain = np.zeros(len(batch_indices), bool)
            if self.plain_words:
                is_plain = np.fromiter(
                    map(self.plain_words.pattern.fullmatch, texts),
                    bool,
                    len(batch_indices),
                )
            for mask, encode in (
                (is_plain, self._by_model),
                (~is_plain, self._by_all_steps),
            ):
                slots[batch_indices[mask]] = self._remember(
                    words[batch_indices[mask]].tolist(), *encode(texts[mask])
                )
        return slots

    def _remember(
        self, words: list[bytes], ids: Iterable[int], lengths: Iterable[int]
    ) -> np.ndarray:
        """Cache the token ids of new words and return their slots."""
        first_slot = len(self.slots)
        n_ids = self.bounds[len(self.slots)]
        self.ids = _write_with_resize(self.ids, n_ids, np.fromiter(ids, ID_TYPE))
        self.bounds = _write_with_resize(
            self.bounds,
            first_slot + 1,
            n_ids + np.cumsum(np.fromiter(lengths, np.int64)),
        )
        self.slots.update(zip(words, count(first_slot)))
        self.n_bytes += sum(map(len, words))
        return np.arange(first_slot, len(self.slots))

    def _by_model(self, words: np.ndarray) -> tuple[Iterable[int], Iterable[int]]:
        """Encode plain words directly with the model, returning concatenated ids and per-word token counts."""
        tokenize = self.tokenizer.model.tokenize
        tokens = [tokenize(word.translate(self.plain_words.spelling)) for word in words]
        return map(attrgetter("id"), chain.from_iterable(tokens)), map(len, tokens)

    def _by_all_steps(self, words: np.ndarray) -> tuple[Iterable[int], Iterable[int]]:
        """Encode any words with the full pipeline, returning concatenated ids and per-word token counts."""
        ids = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                words.tolist(), add_special_tokens=False
            )
        ]
        return chain.from_iterable(ids), map(len, ids)


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` at ``start`` and return the array, doubling its capacity when full to amortize copying."""
    end = start + len(values)
    if end > len(array):
        array, old_array = np.empty(2 * end, array.dtype), array
        array[:start] = old_array[:start]
    array[start:end] = values
    return array


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets, including the end, marking where a word-splitting tokenizer must start a token.

    Only ASCII and U+00C0 to U+00FF are used as context, since other characters may be whitespace or combining marks.
    """
    is_space = data == ord(" ")
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_visible = (data >= ord("!")) & (data <= ord("~"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_boundary[:-2] |= is_space[:-1] & (is_letter | (data == "À".encode()[0]))[1:]
    return is_boundary
