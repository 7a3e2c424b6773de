"""Byte-level BPE through a sentencepiece model made from a rank file.

A rank file lists the tokens (base64) with their merge ranks. Every token
becomes a sentencepiece BPE piece: each of its bytes is written as one
printable character, and its score is the negative rank, so that sentencepiece
merges the pair of lowest rank first, as byte-level BPE does. The normalizer is
the identity. Texts are first cut by the split pattern; no merge crosses a cut.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from array import array
from collections.abc import Iterator

import regex
import sentencepiece
from pyspark.sql import DataFrame

from tally.llm.tables import map_rows

#: The split pattern that belongs to the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_BPE, _UNKNOWN, _NORMAL = 2, 2, 1


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def byte_characters() -> list[str]:
    """One character per byte: printable Latin-1 stands for itself, the rest follows from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: a float, a number or a length-prefixed value."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """Serialised model whose piece ids are the ranks; the piece after the last is the unknown one."""
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    letters = byte_characters()
    pieces = [_field(1, _field(1, "".join(letters[b] for b in token).encode()) + _field(2, float(-rank)) + _field(3, _NORMAL))
              for token, rank in sorted(ranks.items(), key=lambda item: item[1])]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(ranks) + 1) + _field(40, len(ranks))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encoder and decoder over one rank table. Ids of a text are bytes: little-endian unsigned 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.split = regex.compile(SPLIT)
        self.letters = dict(enumerate(byte_characters()))
        self.whole = {token: struct.pack("<I", rank) for token, rank in ranks.items()}
        self.cached = cached
        self.known: dict[str, bytes] = {}

    def _piece(self, part: str) -> bytes:
        raw = part.encode("utf-8")
        ids = self.whole.get(raw)
        if ids is None:
            ids = array("I", self.model.encode(raw.decode("latin-1").translate(self.letters))).tobytes()
        if len(part) < 64:
            if len(self.known) >= self.cached:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        known, piece = self.known.get, self._piece
        return b"".join([known(part) or piece(part) for part in self.split.findall(text or "")])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


def tokenize(docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns per row ``doc_id``, ``n_tokens``, ``ids`` (array, left out without
    ``keep_ids``), ``ids_sha256`` and ``decoded_sha256``, the digests of the ids
    (little-endian unsigned 32-bit) and of the decoded bytes. A NULL text counts
    as empty: no tokens, digests of nothing. Other columns of ``docs`` are
    ignored; repeated rows give repeated results. The rank table travels to the
    tasks with the function (under 1 MB for 50,000 tokens).
    """
    def make():
        bpe = ByteBpe(ranks)

        def work(doc_ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(doc_ids, texts):
                ids = bpe.encode(text)
                digests = hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()
                tokens = (memoryview(ids).cast("I").tolist(),) if keep_ids else ()
                yield (doc_id, len(ids) // 4, *tokens, *digests)
        return work

    ids = "ids array<int>, " if keep_ids else ""
    return map_rows(docs.select("doc_id", "text"),
                    f"doc_id long, n_tokens long, {ids}ids_sha256 string, decoded_sha256 string", make)
