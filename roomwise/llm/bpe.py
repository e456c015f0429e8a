"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The encoder never replays merges over a text. For every prefix of a word it stores
the one token with which the prefix's encoding ends:

* an automaton over the vocabulary lists, for each prefix, the tokens that are
  suffixes of it;
* of these, exactly one fits the last token of what stands before it, which a
  pair test decides (do the two tokens stay apart when their symbols are merged?);
* following the stored tokens back from the whole word gives its ids.

Pair tests and words are remembered, so most of a corpus costs one lookup a word.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import Memory, read_table

# A character that no symbol has; it marks the end of a word inside the encoder.
END = "\n"
# What str.split() cuts at although the vocabulary's white-space pattern does not.
CONTROL_SPACES = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = regex.compile(r"\s+")


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte: itself if printable, else one from 256 on."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
    return [chr(hidden.get(b, b)) for b in range(256)]


class Codec:
    """Encodes and decodes texts by a vocabulary file with word-end suffixes.

    Ids equal those of the library that the file is made for, except that code points without
    a character can be split differently.
    """

    def __init__(self, path: str, remembered: int = 350_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]

        def own(token: str) -> str:
            return token[: -len(suffix)] + END if token.endswith(suffix) else token

        self.ids = {own(t): self.packed(i) for t, i in model["vocab"].items()}
        self.shown = {i: t for t, i in model["vocab"].items()}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {(own(a), own(b)): i for i, (a, b) in enumerate(pairs)}
        self.made = {a + b: i for (a, b), i in reversed(self.rank.items())}
        self.parts = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.right_edge = Memory(lambda t: self._edge(t, 1), len(self.ids))
        self.left_edge = Memory(lambda t: self._edge(t, 0), len(self.ids))
        self.suffixes = ahocorasick.Automaton()
        for token in self.ids:
            self.suffixes.add_word(token, (len(token), token))
        self.suffixes.make_automaton()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.shown |= {i: t for t, i in special.items()}
        self.special = special
        names = "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
        self.cut = regex.compile(f"({names})")
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.symbols = dict(enumerate(byte_symbols()))
        self.apart = Memory(self._apart, 4 * remembered)
        self.word_ids = Memory(self._word, remembered)
        self.piece = Memory(self._piece, remembered)

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain merging by rank; only for the few symbols of one token."""
        symbols = list(symbols)
        while len(symbols) > 1:
            ranks = [self.rank.get(p, len(self.rank)) for p in zip(symbols, symbols[1:], strict=False)]
            best = min(ranks)
            if best == len(self.rank):
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols

    def _whole(self, token: str) -> bool:
        """Whether the token's own text is encoded as this one token."""
        cut = len(token) - 2 if token.endswith(END) else len(token)
        return self.merged([*token[:cut], *([token[cut:]] if token[cut:] else [])]) == [token]

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stand at one end of the token while it is merged, each with the
        rank of the merge that takes it in."""
        out, rank = [], len(self.rank)
        while token:
            out.append((token, rank))
            rank = self.made.get(token, 0)
            token = self.parts[token][side] if token in self.parts else ""
        return out

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before both of
        its symbols are taken in by their own tokens (of equal merges the left one is first)."""
        left, right = pair
        if not left:
            return self._whole(right)
        rank, none = self.rank, len(self.rank)
        for a, until in self.right_edge[left]:
            for b, before in self.left_edge[right]:
                r = rank.get((a, b), none)
                if r < until and r <= before and r < none:
                    return False
        return True

    def _word(self, word: str) -> bytes:
        """Ids, as little-endian 32-bit integers, of one word of the split pattern."""
        # Printable ASCII characters stand for themselves.
        plain = word.isascii() and word.isprintable()
        text = (word if plain else word.encode().decode("latin-1").translate(self.symbols)) + END
        last: list[str] = [""] * (len(text) + 1)  # by prefix length; "" before the first token
        apart, done = self.apart, 0
        for at, (size, token) in self.suffixes.iter(text):
            if at >= done:
                before = last[at + 1 - size]
                if (before or size == at + 1) and apart[before, token]:
                    done = at + 1
                    last[done] = token
        ids, at = [], len(text)
        while at:
            token = last[at]
            ids.append(self.ids[token])
            at -= len(token)
        ids.reverse()
        return b"".join(ids)

    @staticmethod
    def packed(*ids: int) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, piece: str) -> bytes:
        """Ids of what stands between white space."""
        if piece.isalpha():
            return self._word(piece)
        # A word before a comma or full stop is mostly known without it.
        word, mark = piece[:-1], piece[-1]
        if word.isalpha() and mark.isascii():
            return self.piece[word] + self.word_ids[mark]
        return b"".join([self.word_ids[w] for w in self.words.findall(piece)])

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null or empty."""
        out: list[bytes] = []
        text = text or ""
        for part in self.cut.split(text) if any(t in text for t in self.special) else (text,):
            if part in self.special:
                out.append(self.packed(self.special[part]))
                continue
            if not part.isascii():
                # Letters are lowered one by one, so a capital sigma never becomes a final one.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            part = part.lower()
            cut = WHITE_SPACE.split(part) if any(c in part for c in CONTROL_SPACES) else part.split()
            out += map(self.piece.__getitem__, cut)
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings, separated by blanks (the vocabulary names no decoder)."""
        return " ".join(map(self.shown.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def vocabulary_path(path: str | None = None) -> str:
    """The given vocabulary file, else ``word_bpe_49k.json`` in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def codec(path: str) -> Codec:
    """One codec for each worker process, so that later tasks find the words of earlier ones."""
    return Codec(path)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id, ids (binary: little-endian unsigned 32-bit) and decoded text of every document.

    A null text counts as empty and has no ids. Repeated rows are encoded each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(vocabulary_path(path))
        for batch in batches:
            ids = [own.encode(t) for t in batch.column("text").to_pylist()]
            decoded = [own.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, ids binary, decoded string")


def encoding_digests(spark: SparkSession, source: str) -> DataFrame:
    """Number of tokens and digests of ids and decoded text, for comparing encoders over a corpus."""
    return encode_documents(read_table(spark, source, "documents")).select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
