"""SentencePiece tokenization that encodes each distinct word once per Python worker."""

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from embergrid.llm.tokens import ChunkEncoder, get_tokenizer_path, with_leading_space

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
# Covers what normalizers typically change: repeated spaces, uppercase, control characters, ligatures, combining accents.
_NORMALIZER_TEST_TEXT = "  A\t\x01 ﬁé "


class SentencePieceEncoder(ChunkEncoder):
    """A SentencePiece encoder for use in Spark tasks. `path` defaults to `DEFAULT_MODEL` under `$TOKENIZER_DIR`.

    Texts are split between any two bytes that are never adjacent in a vocabulary piece, since no token can span them.
    If the model normalizes its input or lacks byte fallback, texts are encoded without splitting.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        super().__init__(
            spark, Path(path or get_tokenizer_path(DEFAULT_MODEL)).read_bytes()
        )
        model = self.model
        self.n_ids = model.get_piece_size()
        self.adds_space = model.normalize("a").startswith(_SPACE_MARKER)
        self._can_part = np.ones((256, 256), bool)
        self._can_part[:, 0x80:0xC0] = False
        for pair in {
            pair
            for token_bytes in self.spellings().to_pylist()
            for pair in pairwise(token_bytes)
        }:
            self._can_part[pair] = False
        # Each chunk is prefixed with a guard character that never merges and absorbs the model's added leading space.
        unmergeable_bytes = np.flatnonzero(
            (self._can_part[:0x80, :0x80] & self._can_part[:0x80, :0x80].T).all(axis=1)
        )
        self._guard = next(
            (
                chr(byte)
                for byte in unmergeable_bytes
                if byte and self._can_part[byte, 0xC0:].all()
            ),
            "",
        )
        self._can_cut = (
            bool(self._guard)
            and model.is_byte(model.piece_to_id("<0x00>"))
            and model.normalize(_NORMALIZER_TEST_TEXT)
            == f" {_NORMALIZER_TEST_TEXT}".replace(" ", _SPACE_MARKER)
        )

    @property
    def model(self) -> SentencePieceProcessor:
        """The underlying SentencePiece processor."""
        return self.once(
            "model", lambda: SentencePieceProcessor(model_proto=self._definition)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. The ids match encoding each text unsplit."""
        if self._can_cut:
            texts = with_leading_space(pc.replace_substring(texts, _SPACE_MARKER, " "))
        return super().encode(texts)

    def _spell(self) -> list[bytes]:
        model = self.model
        pieces = map(model.id_to_piece, range(self.n_ids))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_part.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        return is_boundary

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        guard = self._guard if self._can_cut else ""
        n_guard_tokens = len(self.model.encode(guard))
        encoded = self.model.encode(
            [guard + chunk.decode() for chunk in chunks], num_threads=1
        )
        return zip(
            chunks, (np.array(ids[n_guard_tokens:], "<u4").tobytes() for ids in encoded)
        )
