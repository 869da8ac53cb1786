"""Byte-level BPE encoding through a trie of distinct words, and decoding.

The BPE encoding of any text ends in one certain token, and what comes before that token is the
encoding of the shorter text. So the last token of every prefix is enough to encode a word: step
back by its length, then by that of the token before. In a trie of words, each node is a prefix. The
last token of a node is the longest one that ends there and stays apart from the last token of the
node where it begins. Sorted words are the trie in depth-first order: a word goes on from the node
where it leaves the word before it, so prefixes that words share are encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.llm.tokens import text_runs

#: How byte-level BPE cuts a text into words; merges never cross a cut.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside these blocks may be letters in one Unicode version and unassigned in another,
#: so the tokenizers library itself cuts texts that hold them.
UNSETTLED = regex.compile(r"[^\u0000-\u0557\u2000-\u206f\u20a0-\u2bff\u3000-\u9fef\uac00-\ud7a3\ufe00-\ufe0f\U0001f000-\U0001faff]")
#: Characters of words, and pairs of tokens, that a worker remembers; beyond that it starts anew.
REMEMBERED_CHARACTERS = 1 << 22
REMEMBERED_PAIRS = 1 << 19
_NEVER = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The byte each letter of a byte-level vocabulary stands for: printable Latin-1 characters
    stand for themselves, the other bytes in order for the letters from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


class TrieEncoder:
    """Encodes and decodes texts with a byte-level BPE vocabulary (the text of its JSON file)."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        settings = json.loads(vocabulary)
        model, letters = settings["model"], _byte_letters()
        kind = settings["pre_tokenizer"] or {}
        if model["type"] != "BPE" or kind.get("type") != "ByteLevel" or kind["add_prefix_space"] or settings["normalizer"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in model["vocab"].items()}
        self.token_of = {token: i for i, token in self.bytes_of.items()}
        added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in added.items()}
        self.added = {token: array("I", [i]).tobytes() for token, i in added.items()}
        self.cut_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.cutter = Tokenizer.from_str(vocabulary).pre_tokenizer
        #: left -> right -> when they merge; token -> when it is made, and of which two.
        self.merge_at: dict[int, dict[int, int]] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            left, right = model["vocab"][left], model["vocab"][right]
            self.merge_at.setdefault(left, {})[right] = rank
            self.made.setdefault(self.token_of[self.bytes_of[left] + self.bytes_of[right]], (rank, left, right))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.starts = {token[:n] for token in self.token_of for n in range(1, len(token) + 1)}
        #: By token, for the tokens before it that were met so far, whether the two stay apart.
        self.apart: dict[int, dict[int, bool]] = {i: {} for i in self.token_of.values()}
        self.pairs = self.characters = 0
        #: A state is the longest end of a prefix that begins some token (under None), with the step
        #: that each next byte takes: to a state, and to all tokens that end there, the longest first.
        self.states: dict[bytes, dict] = {b"": {None: b""}}
        self.known: dict[str, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """(token, until when) of all tokens that lie at one edge of ``token`` while it is built."""
        found = self.edges.get((token, side))
        if found is None:
            inner, until = token, _NEVER
            found = self.edges[token, side] = [(inner, until)]
            while inner in self.made:
                until, inner = self.made[inner][0], self.made[inner][side]
                found.append((inner, until))
        return found

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border of two tokens; of equal merges the leftmost is first."""
        right_side = self._edge(right, 1)
        for a, until_a in self._edge(left, 2):
            merges = self.merge_at.get(a)
            if merges:
                for b, until_b in right_side:
                    if b in merges and merges[b] < until_a and merges[b] <= until_b:
                        return False
        return True

    def _step(self, state: dict, byte: int) -> tuple[dict, list[tuple[int, int, dict[int, bool]]]]:
        """Where ``byte`` leads from ``state``: the next state, and (length, id, pairs) of tokens."""
        end = state[None] + bytes([byte])
        end = next(end[i:] for i in range(len(end)) if end[i:] in self.starts)
        found = [(len(end) - i, self.token_of[end[i:]]) for i in range(len(end)) if end[i:] in self.token_of]
        state[byte] = step = self.states.setdefault(end, {None: end}), [(size, token, self.apart[token]) for size, token in found]
        return step

    def encode_words(self, words: list[str]) -> None:
        """Walk the trie of ``words`` depth first and remember the ids of each."""
        last, states = [-1], [self.states[b""]]  # by prefix length: its last token and its state
        before = b""
        for raw, word in sorted((word.encode(), word) for word in words):
            depth, top = 0, min(len(before), len(raw))
            while depth < top and before[depth] == raw[depth]:
                depth += 1
            del last[depth + 1 :], states[depth + 1 :]
            state, end = states[depth], depth
            for byte in raw[depth:]:
                end += 1
                state, tokens = state.get(byte) or self._step(state, byte)
                for size, token, apart in tokens:
                    if size == end:
                        break
                    left = last[end - size]
                    if left not in apart:
                        apart[left] = self._stay_apart(left, token)
                        self.pairs += 1
                    if apart[left]:
                        break
                last.append(token)
                states.append(state)
            ids = []
            while end:
                ids.append(last[end])
                end -= len(self.bytes_of[last[end]])
            self.known[word] = array("I", reversed(ids)).tobytes()
            before = raw
        if self.pairs > REMEMBERED_PAIRS:
            self.pairs = 0
            for apart in self.apart.values():
                apart.clear()

    def _words(self, text: str) -> list[str]:
        if UNSETTLED.search(text):
            return [text[start:end] for _, (start, end) in self.cutter.pre_tokenize_str(text)]
        return WORDS.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        if self.characters > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.characters = 0
        cut = []
        for text in texts:
            parts = self.cut_added.split(text) if self.cut_added else [text]
            cut.append([word for i, part in enumerate(parts) for word in ([part] if i % 2 else self._words(part))])
        self.known |= self.added
        new = list(set().union(*cut) - self.known.keys())
        self.characters += sum(map(len, new))
        self.encode_words(new)
        return [b"".join(map(self.known.__getitem__, words)) for words in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, added tokens included; broken UTF-8 gives replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def trie_encoder(vocabulary: str) -> TrieEncoder:
    """The worker's encoder of a vocabulary."""
    return TrieEncoder(vocabulary)


def _shared_vocabulary(df: DataFrame, tokenizer_file: str):
    return df.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())


def _encoded(docs: DataFrame, tokenizer_file: str, make: Callable[[TrieEncoder, list[bytes]], dict[str, pa.Array]], schema: str) -> DataFrame:
    """doc_id and the columns that ``make`` gives for the ids of a run of texts."""
    shared = _shared_vocabulary(docs, tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(shared.value)
        for batch in batches:
            row = 0
            for run in text_runs(batch.column("text").to_pylist()):
                doc_ids = batch.column("doc_id").slice(row, len(run))
                yield pa.record_batch({"doc_id": doc_ids} | make(encoder, encoder.encode(run)))
                row += len(run)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, " + schema)


def with_token_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, token_ids) of every row of ``docs`` (doc_id, text; other columns are left out).

    Ids are those of the tokenizers library without special tokens around the text; an added token
    that a text spells out is one id. A null or empty text gives an empty list.
    """

    def lists(_: TrieEncoder, found: list[bytes]) -> dict[str, pa.Array]:
        ends = np.cumsum([0] + [len(ids) // 4 for ids in found])
        return {"token_ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))}

    return _encoded(docs, tokenizer_file, lists, "token_ids array<int>")


def with_decoded_text(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """``rows`` (doc_id, token_ids) with ``text``, what the ids decode to, special tokens included.

    Null ids decode to an empty text.
    """
    shared = _shared_vocabulary(rows, tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = trie_encoder(shared.value)
        for batch in batches:
            texts = pa.array([encoder.decode(ids.as_py() or []) for ids in batch.column("token_ids")], pa.string())
            yield pa.record_batch([*batch.columns, texts], [*batch.schema.names, "text"])

    return rows.select("doc_id", "token_ids").mapInArrow(decode, "doc_id bigint, token_ids array<int>, text string")


def token_roundtrip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, text) of every row of ``docs``: its token ids in short, and what
    they decode to. The digest is of the ids as little-endian unsigned 32-bit integers."""

    def back(encoder: TrieEncoder, found: list[bytes]) -> dict[str, pa.Array]:
        return {
            "n_tokens": pa.array([len(ids) // 4 for ids in found], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(ids).hexdigest() for ids in found], pa.string()),
            "text": pa.array([encoder.decode(np.frombuffer(ids, "<u4").tolist()) for ids in found], pa.string()),
        }

    return _encoded(docs, tokenizer_file, back, "n_tokens bigint, ids_sha256 string, text string")


def document_token_roundtrip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of all documents' token ids and of the texts they decode to; the vocabulary is found
    in TOKENIZER_DIR by default."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = token_roundtrip(docs, tokenizer_file)
    return found.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
