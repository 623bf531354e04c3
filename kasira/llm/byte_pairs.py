"""Byte-level byte-pair encoding by replaying merges over many words at once.

A text is cut into words by the vocabulary's split pattern, and every distinct
word is encoded once. ``MergeReplay`` takes all new words of a batch together:
an inverted index leads from the rank of a token pair to its positions in any
word, and the ranks are replayed in order. A merge touches only the two pairs
next to it. The result is the one that encoding word by word gives, because
words do not influence each other and a merge that opens a pair of lower rank
hands its word over to that pair first.

Token ids travel as packed little-endian 32-bit integers, the form in which
training files store them.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kasira.llm.words import text_slices

# The split pattern that the rank files were made for; white space as Unicode defines it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
CACHED_WORDS = 200_000
GROUP_BYTES = 2 << 20   # of text whose new words are replayed together


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


class MergeReplay:
    """Encoder and decoder for one vocabulary of ranks, with a bounded store of encoded pieces."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.spaces = re.compile(rf"[{_SPACE}] ")
        self.cut = re.compile(rf"(?<![{_SPACE}]) ")
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        joined = sorted((self.ranks[t[:i]] << 32 | self.ranks[t[i:]], rank) for t, rank in self.ranks.items()
                        for i in range(1, len(t)) if t[:i] in self.ranks and t[i:] in self.ranks)
        self.pair_keys, self.pair_ranks = (np.array(c, np.int64) for c in zip(*joined, strict=True))
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str | tuple[str], bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into, or -1."""
        key = left << 32 | right
        at = np.searchsorted(self.pair_keys, key)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], -1)

    def replay(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of every word; no word may be empty."""
        whole = [self.ranks.get(w, -1) for w in words]
        rest = [w for w, rank in zip(words, whole, strict=True) if rank < 0]
        merged = iter(self._merge(rest) if rest else ())
        return [next(merged) if rank < 0 else rank.to_bytes(4, "little") for rank in whole]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        symbols = self.single[np.frombuffer(b"".join(words), np.uint8)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        n = len(symbols)
        word = np.repeat(np.arange(len(words)), sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        after[ends - 1] = -1
        before[ends - sizes] = -1
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def enter(places: np.ndarray) -> None:
            """Add the pairs that begin at these places to the index."""
            places = places[after[places] >= 0]
            rank = self._rank(symbols[places], symbols[after[places]])
            places, rank = places[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.diff(rank, prepend=-1, append=-1)).tolist() if len(rank) else []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                r = int(rank[a])
                if r not in index:
                    index[r] = []
                    heapq.heappush(queue, r)
                index[r].append(places[a:b])

        enter(np.arange(n))
        while queue:
            rank = heapq.heappop(queue)
            found = index.pop(rank)
            p = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            p = p[(symbols[p] >= 0) & (after[p] >= 0)]  # an earlier merge may have taken one of the two
            p = p[self._rank(symbols[p], symbols[after[p]]) == rank]
            if not len(p):
                continue
            leftmost = np.diff(word[p], prepend=-1) != 0
            later, p = p[~leftmost], p[leftmost]
            gone = after[p]
            symbols[p], symbols[gone] = rank, -1
            after[p] = after[gone]
            inner = after[p] >= 0
            before[after[p[inner]]] = p[inner]
            left = before[p]
            enter(np.concatenate([p, left[left >= 0], later]))
        kept = symbols >= 0
        bounds = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])] * 4
        packed = symbols[kept].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]

    def _cut(self, text: str) -> list[str | tuple[str]]:
        """Pieces of a text, each but the first without its leading space.

        A word of the split pattern never reaches over a space that follows
        something else than white space, so the pieces can be split one by one.
        """
        first, *rest = self.cut.split(text) if self.spaces.search(text) else text.split(" ")
        return [(first,), *rest]  # a tuple marks the first piece, which has no space to get back

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of every text; the new words of all texts are replayed together."""
        if len(self.pieces) > CACHED_WORDS:
            self.pieces.clear()
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        group = [self._cut(text) for text in texts]
        new = list({p for pieces in group for p in pieces if p not in self.pieces})
        split = [self.split(p[0]) if isinstance(p, tuple) else [" " + p] if p.isalpha() else self.split(" " + p)
                 for p in new]
        words = list({w for piece in split for w in piece if w not in self.words})
        self.words.update(zip(words, self.replay([w.encode() for w in words]), strict=True))
        known = self.words
        self.pieces.update((p, known[s[0]] if len(s) == 1 else b"".join([known[w] for w in s]))
                           for p, s in zip(new, split, strict=True))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in group]

    def decode(self, packed: bytes) -> bytes:
        """The bytes of the text that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _replayer(rank_file: bytes) -> MergeReplay:
    return MergeReplay(rank_file)


def _ranks(docs: DataFrame, path: str | None):
    with open(path or default_ranks_path(), "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids binary)`` with one row per input row.

    Ids are packed as little-endian 32-bit integers. Null and empty texts have
    none; ids of documents may be null or repeat; other columns are ignored.
    """
    ranks = _ranks(docs, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replayer = _replayer(ranks.value)
        for rows, data, bounds in text_slices(batches, limit=GROUP_BYTES):
            raw = data.tobytes()
            texts = [raw[a:b].decode() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(replayer.encode(texts), pa.binary())],
                                             ["doc_id", "token_ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, token_ids binary")


def decode_documents(tokens: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``(doc_id, token_ids, decoded binary)``: the UTF-8 bytes of each text, from its ids."""
    ranks = _ranks(tokens, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replayer = _replayer(ranks.value)
        for batch in batches:
            texts = [replayer.decode(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    return tokens.select("doc_id", "token_ids").mapInArrow(
        decode, "doc_id long, token_ids binary, decoded binary")


def document_tokens(spark, root: str) -> DataFrame:
    """Token counts of all ``documents``, with digests of their ids and of the decoded texts."""
    coded = decode_documents(encode_documents(spark.read.parquet(f"{root}/documents.parquet")))
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
