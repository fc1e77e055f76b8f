"""Byte-level BPE encoding and decoding with a sentencepiece model made from ranks.

A byte-level vocabulary is a list of byte strings whose rank orders the merges. Each
byte gets a printable character of its own, so every vocabulary entry can be written as
a sentencepiece piece whose score is its negative rank: the library then merges the same
pairs in the same order. Texts are first cut by the vocabulary's split pattern, and each
cut is encoded alone. Decoding maps each id back to its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snaphist.llm.tables import per_batch

RANKS = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: One character for each byte, none of which sentencepiece treats as special.
LETTERS = "".join(chr(0x4E00 + b) for b in range(256))
#: Encoded cuts that a worker keeps, and the longest one that it keeps.
REMEMBERED, LONGEST = 80_000, 64


def letters_and_numbers() -> dict[str, tuple[str, str]]:
    r"""What \p{L} and \p{N} stand for in tiktoken, and where the regex module differs.

    The two libraries follow different versions of Unicode. Both results are the insides
    of character sets.
    """
    import regex
    import tiktoken

    def ranges(found: set[str]) -> str:
        codes = np.array(sorted(map(ord, found)), np.int64)
        first, last = np.diff(codes, prepend=-2) > 1, np.diff(codes, append=1 << 30) > 1
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[first], codes[last], strict=True))

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    out = {}
    for name in (r"\p{L}", r"\p{N}"):
        single = tiktoken.Encoding("bytes", pat_str=name, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        theirs = set(single.decode(single.encode_ordinary(every)))
        out[name] = ranges(theirs), ranges(theirs ^ set(regex.findall(name, every)))
    return out


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """The rank file in ``folder`` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def vocabulary(ranks: bytes) -> list[bytes]:
    """Byte strings by id."""
    pairs = [line.split() for line in ranks.splitlines() if line]
    out = [b""] * (max(int(b) for _, b in pairs) + 1)
    for text, rank in pairs:
        out[int(rank)] = base64.b64decode(text)
    return out


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised BPE model: piece k has id k and score -k; unknown comes last."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model, letters = pb.ModelProto(), dict(enumerate(LETTERS))
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=piece.decode("latin-1").translate(letters), score=-float(rank), type=pb.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=pb.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encodes and decodes texts; built once in each Python worker."""

    _built: dict[str, Codec] = {}

    def __init__(self, ranks: bytes):
        import regex
        import sentencepiece

        self.pieces = np.array(vocabulary(ranks), object)
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(list(self.pieces)))
        self.cut = regex.compile(PATTERN).findall
        sets, exact = letters_and_numbers(), PATTERN
        for name, (members, _) in sets.items():
            exact = exact.replace(name, f"[{members}]")
        self.cut_exactly = regex.compile(exact, regex.V1).findall
        unlike = "".join(differ for _, differ in sets.values())
        self.disputed = regex.compile(f"[{unlike}]" if unlike else "(?!)").search
        self.letters = dict(enumerate(LETTERS))
        self.known: dict[str, bytes] = {}

    @classmethod
    def of(cls, ranks: bytes) -> Codec:
        key = hashlib.sha256(ranks).hexdigest()
        if key not in cls._built:
            cls._built[key] = cls(ranks)
        return cls._built[key]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        cuts, known = self.cut(text), self.known
        new = [x for x in set(cuts) if x not in known]
        # Cuts with characters on which the libraries differ are never kept, so they are always new.
        disputed = any(not x.isascii() and self.disputed(x) for x in new)
        if disputed:
            cuts = self.cut_exactly(text)
            new = [x for x in set(cuts) if x not in known]
        if new:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(cuts))
            made = self.encoder.encode([x.encode().decode("latin-1").translate(self.letters) for x in new], num_threads=1)
            known.update((x, np.array(ids, "<u4").tobytes()) for x, ids in zip(new, made, strict=True))
        out = b"".join([known[x] for x in cuts])
        for x in new:
            if len(x) > LONGEST or disputed and self.disputed(x):
                del known[x]
        return out

    def decode(self, ids: bytes) -> bytes:
        """The text's UTF-8 bytes."""
        return b"".join(self.pieces[np.frombuffer(ids, "<u4")])


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id and ``token_ids`` (little-endian unsigned 32-bit, packed) for every row.

    A null text is encoded as an empty one, which has no tokens.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        codec = Codec.of(ranks)
        return {"doc_id": batch.column(0), "token_ids": [codec.encode(x.as_py() or "") for x in batch.column(1)]}

    return per_batch(docs.select("doc_id", "text"), f"doc_id {kind}, token_ids binary", run)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded`` (UTF-8 bytes) to rows of doc_id and token_ids."""
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> dict:
        codec = Codec.of(ranks)
        return {"doc_id": batch.column(0), "token_ids": batch.column(1), "decoded": [codec.decode(x.as_py() or b"") for x in batch.column(1)]}

    return per_batch(encoded.select("doc_id", "token_ids"), f"doc_id {kind}, token_ids binary, decoded binary", run)
