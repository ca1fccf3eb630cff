"""Tokenization inside Spark tasks, cached so that each distinct word is encoded once per Python worker."""

import json
import os
import re
import string
from abc import ABC, abstractmethod
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from embergrid.llm.words import (
    counts_to_offsets,
    lookup_byte_flags,
    to_binary_array,
    texts_to_bytes,
)

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
MAX_CACHED_CHUNKS = 170_000
MAX_CACHED_CHUNK_LENGTH = 32
CHUNKS_PER_CALL = 4096

# The second-to-last bytes in the UTF-8 encodings of non-ASCII whitespace characters.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"
# A byte-level vocabulary maps printable bytes to their Latin-1 characters, and the rest to code points from 256 up.
_NON_PRINTABLE_BYTES = dict(
    enumerate(
        (byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()),
        256,
    )
)
_BYTE_ALPHABET = "".join(map(chr, range(256))).translate(
    {byte: code_point for code_point, byte in _NON_PRINTABLE_BYTES.items()}
)
# Latin and Cyrillic letters with an optional leading space, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")


def get_tokenizer_path(name: str) -> Path:
    """Return the path of a file in `$TOKENIZER_DIR`."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text. Null and empty texts become empty strings."""
    data, offsets = texts_to_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    prefixed = to_binary_array(
        np.insert(data, offsets[:-1][is_nonempty], ord(" ")),
        offsets + counts_to_offsets(is_nonempty),
    )
    return prefixed.view(pa.large_string())


class ChunkEncoder(ABC):
    """A tokenizer that splits texts at boundaries no token can span and looks the chunks up in a bounded cache.

    The ids are identical to those from encoding the whole text. The tokenizer `definition` is read once and broadcast.
    """

    n_ids: int
    adds_space = False
    _can_cut = False

    def __init__(self, spark: SparkSession, definition: str | bytes) -> None:
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets. No special tokens are added."""
        data, offsets = texts_to_bytes(texts)
        is_boundary = (
            self._word_ends(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(
            self._look_up(chunks.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, byte_offsets = texts_to_bytes(encoded.take(chunks.indices))
        return ids.view("<u4"), byte_offsets[np.searchsorted(boundaries, offsets)] // 4

    def spellings(self) -> pa.Array:
        """Return the bytes of every token, indexed by id."""
        return self.once(
            "spellings", lambda: pa.array(self._spell(), pa.large_binary())
        )

    def once(self, name: str, factory: Callable[[], Any]) -> Any:
        """Call `factory` once per worker and cache the result in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if name not in state:
            state[name] = factory()
        return state[name]

    @property
    def _definition(self) -> str | bytes:
        return self._shared.value["definition"]

    def _look_up(self, chunks: np.ndarray) -> list[bytes]:
        cache = self.once("cache", dict)
        encoded = list(map(cache.get, chunks))
        cache_misses = {
            chunks[index]: index for index, ids in enumerate(encoded) if ids is None
        }
        for chunk, ids in self._encode_chunks(list(cache_misses)):
            encoded[cache_misses[chunk]] = ids
            if len(cache) < MAX_CACHED_CHUNKS and len(chunk) <= MAX_CACHED_CHUNK_LENGTH:
                cache[chunk] = ids
        return encoded

    @abstractmethod
    def _spell(self) -> list[bytes]:
        """Return the bytes of every token."""

    @abstractmethod
    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the safe split positions, with one entry per byte boundary including both ends."""

    @abstractmethod
    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each chunk with its ids packed as little-endian 32-bit integers."""


class Encoder(ChunkEncoder):
    """Wraps a `tokenizers` file for use inside tasks. `path` defaults to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`.

    Byte-level BPE never merges across word boundaries, so texts are split there. Other tokenizers receive whole
    texts. With `plain_specials`, special token strings inside a text are encoded as ordinary text.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, plain_specials: bool = False
    ) -> None:
        definition = Path(path or get_tokenizer_path(DEFAULT_TOKENIZER_FILE)).read_text(
            "utf-8"
        )
        super().__init__(spark, definition)
        self._plain_specials = plain_specials
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self.special_strings = [token["content"] for token in added_tokens]
        self.n_ids = max(
            len(config["model"]["vocab"]),
            0,
            *(token["id"] + 1 for token in added_tokens),
        )
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.is_lossless = (
            pre_tokenizer.get("type") == "ByteLevel"
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )
        self._can_cut = (
            self.is_lossless
            and pre_tokenizer.get("use_regex", True)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(map(str.isspace, "".join(self.special_strings)))
            and not any(map(str.isalpha, self.special_strings))
        )

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying tokenizer, loaded once per worker."""
        return self.once("tokenizer", self._load)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids to text. Byte-level tokens are decoded by concatenating their bytes."""
        if not self.is_lossless:
            return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        token_bytes = self.once(
            "spelling objects", lambda: np.array(self._spell(), object)
        )
        return b"".join(token_bytes[ids].tolist()).decode(errors="replace")

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    def _spell(self) -> list[bytes]:
        token_bytes = [b""] * self.n_ids
        for token, token_id in self.tokenizer.get_vocab().items():
            is_literal = token in self.special_strings or not self.is_lossless
            token_bytes[token_id] = (
                token.encode()
                if is_literal
                else token.translate(_NON_PRINTABLE_BYTES).encode("latin-1")
            )
        return token_bytes

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark the positions where whitespace follows non-whitespace or punctuation follows a letter."""

        def is_in(characters: bytes) -> np.ndarray:
            return lookup_byte_flags(
                data, bytes(byte in characters for byte in range(256))
            )

        is_non_space = data > 0x20
        is_non_space[1:] &= ~(is_in(_UNICODE_SPACE_BYTES)[:-1] & (data[1:] >= 0x80))
        punctuation = "".join(
            set(string.punctuation).difference(*self.special_strings)
        ).encode()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_non_space[:-1] & is_in(b" \t\r\n")[1:]
        is_boundary[1:-1] |= (
            is_in(string.ascii_letters.encode())[:-1] & is_in(punctuation)[1:]
        )
        return is_boundary

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each chunk with its ids. Plain words go directly to the BPE model, which is well over twice as fast."""
        tokenize_word = self.tokenizer.model.tokenize
        remaining = []
        for chunk in chunks:
            if self._can_cut and _PLAIN_WORD_PATTERN.fullmatch(chunk.decode()):
                tokens = tokenize_word(
                    charmap_decode(chunk, "strict", _BYTE_ALPHABET)[0]
                )
                yield chunk, b"".join(
                    [token.id.to_bytes(4, "little") for token in tokens]
                )
            else:
                remaining.append(chunk)
        for start in range(0, len(remaining), CHUNKS_PER_CALL):
            batch = remaining[start : start + CHUNKS_PER_CALL]
            words = [chunk.decode() for chunk in batch]
            encoding = self.tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4").tobytes()
            bounds = (
                4
                * counts_to_offsets(
                    np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
                )
            ).tolist()
            yield from (
                (chunk, ids[begin:end])
                for chunk, begin, end in zip(batch, bounds, bounds[1:])
            )
