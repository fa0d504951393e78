"""Token counts without tokenising: a byte-pair vocabulary compiled to a transducer.

The transducer reads a text character by character. Each transition is labelled with the change it
makes to the number of tokens, so the labels of a run add up to the count. Two facts keep it finite.
A sequence of tokens is the encoding of a text exactly when each neighbouring pair is the encoding
of its own text, so the last token of every prefix follows from the tokens before it. And only
positions from which a vocabulary entry could still grow matter, which are a few characters back.
States and transitions are compiled when a text first needs them.

After a space that follows another character, the state no longer depends on what came before. A text
is cut there into chunks. The state map of such a chunk is constant, and composing the maps over
all chunks of a batch is a prefix sum of their counts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from tidemark.llm.shared import slices
from tidemark.llm.words import text_bytes

_SLICE_BYTES = 8 << 20
#: The compiled part is dropped beyond this many states and grows anew, which bounds its memory.
_MOST_STATES = 200_000
_NEVER = float("-inf")
#: Width of the table of transitions, and the longest chunk that is read through it.
_LETTERS = 96
_LONG = 64


class Transducer:
    """Counts the tokens of a sentencepiece BPE model that keeps texts as they are and falls back to bytes."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size()) if not special(i)}
        probe = "  ﬁ  Å b "
        if model.decode(model.encode(probe)) != probe or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{model_file}: only models without text normalisation and with byte fallback can be compiled")
        self.growing = {piece[:n] for piece in self.score for n in range(1, len(piece))}
        self.restart()

    def restart(self) -> None:
        self.open: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.letters = [""]
        self.letter = np.zeros(sys.maxunicode + 1, np.uint8)
        self.steps = np.zeros((1 << 14, _LETTERS), np.int32)
        self.state((("", "", 0),))

    def state(self, key: tuple) -> int:
        if key not in self.number:
            self.number[key] = len(self.open)
            self.open.append(key)
        return self.number[key]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text: the best-scored neighbouring pair merges first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            best = scores.index(max(scores))
            if scores[best] == _NEVER:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay two tokens side by side."""
        known = self.pairs.get((before, token))
        if known is None:
            known = self.pairs[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def move(self, state: int, char: str) -> tuple[int, int]:
        """Compile one transition: the next state and the change of the token count.

        A state lists, for each position where a token may still be growing, the characters since then,
        the token that ends there and how many tokens it has more than the current position.
        """
        growing, last, count = [], "", 0
        for since, before, more in self.open[state]:
            if char == "▁" and before[-1:] != char:
                before = ""  # no token continues past a space, so what came before can't matter
            token = since + char
            if token in self.growing:
                growing.append((token, before, more))
            if (token in self.score or not since) and self.follows(before, token):
                last, count = token, more + (1 if token in self.score else len(char.encode()))
        after = self.state((*((token, before, more - count) for token, before, more in growing), ("", last, 0)))
        return after, count

    def learn(self, chars: np.ndarray) -> np.ndarray:
        """Columns of the step table for characters; 0 for those beyond its width."""
        new, times = np.unique(chars[self.letter[chars] == 0], return_counts=True)
        for code in new[np.argsort(-times, kind="stable")][:_LETTERS - len(self.letters)].tolist():
            self.letter[code] = len(self.letters)
            self.letters.append(chr(code))
        return self.letter[chars]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, whose spaces are already the vocabulary's space character.

        All texts advance together, one character at a time, through a table of the known transitions.
        Long texts and those with rare characters are read one by one.
        """
        if len(self.open) > _MOST_STATES:
            self.restart()
        size = np.array([len(t) for t in texts], np.int64)
        letters = self.learn(np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"))
        begin = np.cumsum(size) - size
        common = np.minimum.reduceat(letters, begin) > 0 if len(letters) else size > 0
        total = np.zeros(len(texts), np.int64)
        for i in np.flatnonzero(~common | (size > _LONG)).tolist():
            state = 0
            for char in texts[i]:
                state, count = self.moves.get((state, char)) or self.moves.setdefault((state, char), self.move(state, char))
                total[i] += count
        lane = np.flatnonzero(common & (size <= _LONG))
        lane = lane[np.argsort(-size[lane], kind="stable")]
        state = np.zeros(len(lane), np.int64)
        for at in range(size[lane[0]] if len(lane) else 0):
            live = np.searchsorted(-size[lane], -at)  # texts longer than ``at``
            lane, state = lane[:live], state[:live]
            letter = letters[begin[lane] + at]
            step = self.steps[state, letter]
            if (new := step == 0).any():
                for key in np.unique(state[new] * _LETTERS + letter[new]).tolist():
                    after, count = self.move(key // _LETTERS, self.letters[key % _LETTERS])
                    if after >= len(self.steps):
                        self.steps = np.concatenate([self.steps, np.zeros_like(self.steps)])
                    self.steps[key // _LETTERS, key % _LETTERS] = after << 8 | count + 128
                step = self.steps[state, letter]
            state = step.astype(np.int64) >> 8
            total[lane] += (step & 255) - 128
        return total


@cache
def _transducer(model_file: str) -> Transducer:
    return Transducer(model_file)


def count_batch(machine: Transducer, texts: pa.Array) -> np.ndarray:
    """Tokens of each text."""
    texts = texts.fill_null("").cast(pa.large_string())
    empty = pc.equal(texts, "").to_numpy(zero_copy_only=False)
    none, blank = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    # The model puts a space before each text, and reads its own space character as a space.
    data, offsets = text_bytes(pc.binary_join_element_wise(none, pc.replace_substring(texts, "▁", " "), blank))
    space = data == 0x20
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[offsets[:-1]] = True
    begin = np.flatnonzero(cut)
    chunks = pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(np.append(begin, len(data)).astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    counts = machine.count(pc.replace_substring(chunks.dictionary, " ", "▁").to_pylist())
    sums = np.concatenate([[0], np.cumsum(counts[chunks.indices.to_numpy()])])
    totals = np.diff(sums[np.searchsorted(begin, offsets)])
    totals[empty] = 0
    return totals


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Count the tokens of every text as sentencepiece does, without begin, end or other added tokens.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens). Null counts as an empty text, which has no tokens. Strings of special tokens inside a text
    are ordinary text. ``model_file`` is sent to the executors. An empty table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _transducer(SparkFiles.get(name))
        for batch in slices(batches, "text", _SLICE_BYTES):
            n = count_batch(machine, batch["text"])
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], size, pa.array(n), pa.array(n > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
