"""Byte-pair encoding of whole texts, cut at certain token boundaries.

A pair of adjacent bytes that occurs inside no vocabulary token can never end
up in one token: merging across it would create a token that holds the pair.
Text may therefore be cut at every such pair, the fragments encoded on their
own, and their ids concatenated.  Frequent fragments are encoded once per
Python worker and then looked up, so the cost of a long text is that of its
new fragments.

Null and empty texts give no ids.  Special tokens written out in a text become
their own ids, as the ``tokenizers`` library treats them by default.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.models import BPE

# Fragments remembered per Python worker (about 200 bytes each).
REMEMBERED = 800_000
# Longer fragments are rare and not remembered.
LONGEST = 64
# Control characters that str.split() takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"


# A word of Latin letters with marks after it.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?|]*)")

# How byte-level vocabularies that keep white space split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The printable characters that byte-level vocabularies write the 256 bytes with.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_ALPHABET = {b: chr(256 + i) for i, b in enumerate(_OTHERS)}


class _Memory(dict):
    """Ids of fragments as little-endian bytes, computed at first use."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids


class BoundaryEncoder:
    """Encoder for one tokenizer file whose model is a byte-level BPE."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        inside: set[str] = set()
        for token in model["vocab"]:
            token = token.removesuffix(self.suffix) if self.suffix else token
            inside.update(map("".join, zip(token, token[1:], strict=False)))
        #: Adjacent characters of the byte alphabet that some token holds.
        self.inside = inside
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.model = self.tokenizer.model
        self.open_model = BPE(vocab=model["vocab"], merges=merges)
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        #: White space is dropped before merging, so every white space is a boundary.
        self.drops_space = self.tokenizer.normalizer is not None and not any(
            "Ġ" in token for token in model["vocab"] if len(token) > 1 and token != f"Ġ{self.suffix}"
        )
        if not self.drops_space:
            # The same vocabulary as merge ranks, for a library that encodes short pieces faster.
            letters = {chr(b): b for b in _PRINTABLE} | {v: k for k, v in BYTE_ALPHABET.items()}
            self.ranked = tiktoken.Encoding(
                os.path.basename(path),
                pat_str=WORDS,
                mergeable_ranks={
                    bytes(letters[c] for c in token): i
                    for token, i in model["vocab"].items()
                    if all(c in letters for c in token) and token not in special
                },
                special_tokens={},
            )
        self.memory = _Memory(self._encode_piece)
        vocabulary = [""] * (max(self.tokens.values()) + 1)
        for token, i in self.tokens.items():
            vocabulary[i] = token
        self.vocabulary = vocabulary

    @staticmethod
    def _ids(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> list[int]:
        """Ids of one word in the byte alphabet, cut at certain boundaries."""
        ids: list[int] = []
        done = 0
        inside = self.inside
        for i in range(1, len(word)):
            if word[i - 1 : i + 1] not in inside:
                ids += [t.id for t in self.open_model.tokenize(word[done:i])]
                done = i
        # Only a word's last fragment carries the end-of-word mark.
        ids += [t.id for t in self.model.tokenize(word[done:])]
        return ids

    def _encode_piece(self, piece: str) -> bytes:
        if self.special is not None and self.special.fullmatch(piece):
            return self._ids([self.tokens[piece]])
        if not self.drops_space:
            return self._ids(self.ranked.encode_ordinary(piece))
        if plain := PLAIN.fullmatch(piece):
            # Letters and the marks after them are separate words to the tokenizer.
            letters, marks = plain.groups()
            words = [letters.lower().encode().decode("latin-1").translate(BYTE_ALPHABET), marks]
        else:
            normal = self.tokenizer.normalizer.normalize_str(piece)
            words = [w for w, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return self._ids([i for w in words if w for i in self._word(w)])

    def _pieces(self, text: str) -> list[str]:
        if self.special is not None and "<" in text and self.special.search(text):
            parts = self.special.split(text)
            return [
                piece
                for i, part in enumerate(parts)
                for piece in ([part] if i % 2 else self._cut(part) if part else [])
            ]
        return self._cut(text)

    def _cut(self, text: str) -> list[str]:
        if self.drops_space:
            if any(c in text for c in _SEPARATORS):
                return re.findall(r"[^ \t-\r]+", text)
            return text.split()
        # No token holds a space or line break after another character, so text can be
        # cut before each; runs of them stay whole.
        if "  " in text or "\n\n" in text or "\x00" in text:
            return re.findall(r"[ \n]+[^ \n]*|[^ \n]+", text)
        return text.replace("\n", "\x00\n").replace(" ", "\x00 ").split("\x00")

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.memory.__getitem__, self._pieces(text))) if text else b""

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids, special tokens included."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokenizer.decoder is None:
            return " ".join([self.vocabulary[i] for i in numbers])
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


@cache
def encoder(path: str) -> BoundaryEncoder:
    """The encoder of a tokenizer file, loaded once per Python process."""
    # Spark runs one Python worker per core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return BoundaryEncoder(path)


def encode_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "token_ids"
) -> DataFrame:
    """Add each text's ids as an array column ``out``; an existing column of that name is replaced.

    ``tokenizer_path`` must be readable on every executor.
    """
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.ArrayType(T.IntegerType()))])
    column = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in batches:
            ids = [own.encode(t.as_py()) for t in batch.column(column)]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), values)],
                names=[*batch.schema.names, out],
            )

    return docs.mapInArrow(run, schema)


def decode_documents(
    docs: DataFrame, tokenizer_path: str, ids: str = "token_ids", out: str = "decoded"
) -> DataFrame:
    """Add the text that each array of ids stands for as column ``out``; null ids give ''."""
    docs = docs.drop(out)
    schema = T.StructType([*docs.schema.fields, T.StructField(out, T.StringType())])
    column = docs.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in batches:
            texts = [own.decode(np.array(x.as_py() or [], "<u4").tobytes()) for x in batch.column(column)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, out]
            )

    return docs.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text in one pass; per document the digests of both results.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer_path)
        for batch in batches:
            size, encoded, decoded = [], [], []
            for text in batch.column(1):
                ids = own.encode(text.as_py())
                size.append(len(ids) // 4)
                encoded.append(hashlib.sha256(ids).hexdigest())
                decoded.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(encoded), pa.array(decoded)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
