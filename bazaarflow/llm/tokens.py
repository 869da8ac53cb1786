"""Subword token ids of texts, encoded once per distinct word and worker.

A byte-level BPE vocabulary with the usual split pattern takes the last space or line feed before a
word apart from what precedes it. So a text is cut before these, every distinct piece is encoded
once by the tokenizers library, and texts are put together from numpy tables of pieces.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space in Arrow's patterns.
SPACE = r"[\s\x0b\x1c-\x1f\x85\pZ]"
#: Characters of the pieces that a worker remembers; beyond that it starts anew.
REMEMBERED_CHARACTERS = 1 << 23
#: New pieces are encoded in texts of so many.
JOINED = 256
#: Marks the piece at the start of a text, which has no white space before it; no valid text holds it.
FIRST = "\ud800"


class Encoder:
    """Turns lists of texts into token ids; keeps what it has encoded."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.sizes = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, dtype=np.int64)  # in bytes, by id
        self.sizes[list(tokens.values())] = [len(token) for token in tokens]
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.sizes[i] = len(token.content.encode())
        added = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        # white space stays together up to its last character; before an added token or the end, altogether
        self.long_run = f"{SPACE}{{3}}|{SPACE}{{2}}(?:\\z|{added})" if added else f"{SPACE}{{3}}|{SPACE}{{2}}\\z"
        self.cut = re.compile(f"(?=[ \n](?!{added})\\S)" if added else r"(?=[ \n]\S)")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.characters = 0
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.ends = np.zeros(1 << 18, dtype=np.int64)  # of piece i, at i + 1

    def _cut(self, texts: list[str]) -> pa.ListArray:
        """The pieces of every text. All but the first lack the space before them; a line feed stays.

        Texts with short runs of white space may be cut before every space and line feed.
        """
        column, parts, row = pa.array(texts, pa.string()), [], 0
        for long, rows in groupby(pc.match_substring_regex(column, self.long_run).to_pylist()):
            count = len(list(rows))
            if long:
                found = [self.cut.split(text) for text in texts[row : row + count]]
                found = [[cut[0], *(p[p[0] == " " :] for p in cut[1:])] for cut in found]
                parts.append(pa.array(found, pa.list_(pa.string())))
            else:
                parts.append(pc.split_pattern(pc.replace_substring(column.slice(row, count), "\n", " \n"), " "))
            row += count
        return pa.concat_arrays(parts)

    def _add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        count, used = len(self.known), self.ends[len(self.known)]
        ends = used + np.cumsum(sizes)
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)))
        if count + len(pieces) >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros(len(self.ends) + len(pieces), np.int64)))
        self.ids[used : used + len(ids)] = ids
        self.ends[count + 1 : count + 1 + len(pieces)] = ends
        self.known.update(zip(pieces, range(count, count + len(pieces))))
        self.characters += sum(map(len, pieces))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.array([len(ids) for ids in found], dtype=np.int64)
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), sizes

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces: words in long texts, whose ids are told apart by their bytes; those at the
        start of a text or with white space at an end alone."""
        words = [p for p in pieces if p[:1] != FIRST and not (p[p[:1] == "\n" :][:1] or " ").isspace() and not p[-1].isspace()]
        for start in range(0, len(words), 16 * JOINED):
            part = words[start : start + 16 * JOINED]
            whole = [p if p[0] == "\n" else " " + p for p in part]
            ids, _ = self._encode(["".join(whole[i : i + JOINED]) for i in range(0, len(part), JOINED)])
            ends = np.cumsum([len(p.encode()) for p in whole])
            self._add(part, ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right"), prepend=0))
        others = list(set(pieces).difference(words))
        if others:
            self._add(others, *self._encode([p[1:] if p[:1] == FIRST else p if p[:1] == "\n" else " " + p for p in others]))

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        numbers = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(numbers < 0)
        if len(new):
            self._learn(list(dict.fromkeys(pieces[i] for i in new)))
            numbers[new] = [self.known[pieces[i]] for i in new]
        return numbers

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all pieces, and how many each text has."""
        if self.characters > REMEMBERED_CHARACTERS:
            self._forget()
        if not texts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = self._cut(texts)
        at, pieces = cut.offsets.to_numpy(), cut.values
        coded = pieces.dictionary_encode()
        numbers = self._numbers(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        numbers[at[:-1]] = self._numbers([FIRST + p for p in pieces.take(pa.array(at[:-1])).to_pylist()])
        return numbers, np.diff(at).astype(np.int64)

    def lengths(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of every text."""
        numbers, counts = self._pieces(texts)
        sizes = np.concatenate(([0], np.cumsum(self.ends[numbers + 1] - self.ends[numbers])))
        at = np.concatenate(([0], np.cumsum(counts)))
        return sizes[at[1:]] - sizes[at[:-1]]

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``end_id`` after each text, and the number of ids of every text."""
        numbers, counts = self._pieces(texts)
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        last = np.cumsum(counts) - 1
        extra = np.zeros(len(numbers), dtype=np.int64)
        extra[last] = 1
        filled = np.cumsum(sizes + extra)
        out = np.full(filled[-1] if len(filled) else 0, end_id, dtype=np.uint32)
        before = filled - sizes - extra
        shift = np.repeat(before - (np.cumsum(sizes) - sizes), sizes)
        places = np.arange(len(shift)) + shift
        out[places] = self.ids[np.repeat(starts - before, sizes) + places]
        return out, np.diff(np.concatenate(([0], filled[last])))


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """The worker's encoder of a vocabulary (the text of its JSON file); a task has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(vocabulary)


def text_runs(texts: list[str], characters: int = 1 << 21):
    """Successive runs of texts of about so many characters, so memory doesn't follow the batch."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            yield texts[start : i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield texts[start:]
