"""Byte-pair encoding by an automaton over tokens.

Every text has one correct tokenization, and the correct ones form the paths
of a deterministic automaton whose arcs are labelled with tokens. It is built
from the merge rules in order. At first any base symbol may follow any other.
The gadget of a rule ``(a, b)`` adds an arc ``ab`` wherever ``a`` then ``b``
could be taken, leading where ``b`` led, and removes ``b`` after ``a``.

The automaton is never built as a whole: an explicit table would have a cell
for every pair of tokens. Its arcs are worked out when a text needs them. A gadget
copies arcs from existing states, so it is enough to store what it copied
from: ``ab`` is entered like ``a`` and left like ``b``, as things stood before
its rule. ``follows`` reads an arc off these records and keeps it in a
transition table that fills as texts need it.

To encode, a pre-split word is read from left to right along the longest arc
that its current state has, going back where a state has none for what comes
next. Each prefix of a word is spelled by one path only, so no position is
entered twice. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import json
import unicodedata
import weakref
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from reccraft.llm.shared import Shared

_CACHED_WORDS = 250_000
_CACHED_ARCS = 300_000
_START = -1
_BEGINNING = 3
_REBUILT = {"_table", "_words", "_final", "_inner", "_longest_final", "_reach", "_specials", "pieces",
            "_label_ids", "_labels"}


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    visible, otherwise the next free one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class _Words(dict):
    """Arc ids of each stretch between spaces seen so far, within a bounded size."""

    def __init__(self, automaton: MergeAutomaton):
        super().__init__()
        # A weak reference, so that workers free an automaton once it is unused.
        self._automaton = weakref.proxy(automaton)

    def __missing__(self, word: str) -> tuple[int, ...]:
        pieces = self._automaton.pieces(word)
        arcs = self._automaton.read(word) if pieces == [word] \
            else tuple(chain.from_iterable(map(self.__getitem__, pieces)))
        if len(self) >= _CACHED_WORDS:
            self.clear()
        self[word] = arcs
        return arcs


class MergeAutomaton:
    """The token automaton of a tokenizer file (JSON) with word-end symbols."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model = parts["model"]
        steps = [s["type"] for s in parts["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or parts["decoder"] is not None:
            raise ValueError("the tokenizer must be lower-casing BPE without a decoder")
        self._end = model["end_of_word_suffix"] or ""
        self._symbols = _byte_symbols()
        self._split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.ids = dict(model["vocab"])
        self.labels = {i: label for label, i in chain(self.ids.items(), self.special.items())}
        self._compile([tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]])
        self._prepare()

    def _compile(self, merges: list[tuple[str, str]]) -> None:
        """Apply the gadget of every rule, in order."""
        self._enters_like, self._leaves_like, self._removed = {}, {}, {}
        self._born = {self.ids[s + end]: 0 for s in self._symbols for end in ("", self._end)}
        for rule, (left, right) in enumerate(merges, 1):
            a, b, ab = self.ids[left], self.ids[right], self.ids[left + right]
            self._enters_like[ab], self._leaves_like[ab], self._born[ab] = a, b, rule
            self._removed[a, b] = rule

    def _prepare(self) -> None:
        self._table: dict[tuple[int, int], bool] = {}
        self._words = _Words(self)
        self.pieces = regex.compile(self._split).findall
        # Labels that end a word, by what they spell, and all others.
        self._final, self._inner = {}, {}
        for token in self._born:
            label = self.labels[token]
            ends_word = len(label) > len(self._end) and label.endswith(self._end)
            if ends_word:
                self._final[label.removesuffix(self._end)] = token
            if not ends_word or not self._end:
                self._inner[label] = token
        self._longest_final = max(map(len, self._final))
        # The length of the longest inner label that begins with these symbols.
        self._reach: dict[str, int] = {}
        for label in self._inner:
            begin = label[:_BEGINNING]
            self._reach[begin] = max(len(label), self._reach.get(begin, 0))
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) \
            if self.special else None
        self._label_ids = pa.array(self.labels.keys(), pa.int32())
        self._labels = pa.array(self.labels.values(), pa.string())

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in _REBUILT}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def follows(self, state: int, token: int) -> bool:
        """Is there an arc ``token`` out of the state that arc ``state`` leads to?"""
        if len(self._table) >= _CACHED_ARCS:
            self._table.clear()
        known = self._table[state, token] = state == _START or self._trace(state, token)
        return known

    def _trace(self, a: int, b: int) -> bool:
        # Only rules before ``limit`` had been applied when the arc was copied.
        limit = len(self._born) + 1
        while self._removed.get((a, b), limit) >= limit:
            if self._born[a] > self._born[b]:
                limit, a = self._born[a], self._leaves_like[a]
            elif self._born[b]:
                # A rule works from left to right: where it made b, it had been
                # tried on the pair before.
                limit, b = self._born[b] + 1, self._enters_like[b]
            else:
                return True
        return False

    def read(self, word: str) -> tuple[int, ...]:
        """The arcs that spell one pre-split word."""
        # ASCII letters and digits are their own symbols.
        text = word if word.isascii() and word.isalnum() else "".join([self._symbols[b] for b in word.encode("utf-8")])
        inner, reach, table = self._inner, self._reach, self._table
        size, at, state = len(text), 0, _START
        path, begins, left = [], [], set()
        # Arcs longer than ``length`` have been tried in this state.
        length = size
        while at < size:
            token, rest = None, size - at
            if length >= rest:
                if rest <= self._longest_final:
                    token = self._final.get(text[at:])
                length = rest if token is not None else rest - 1
            if token is None:
                length = min(length, reach.get(text[at:at + _BEGINNING], _BEGINNING - 1))
                while length > 0 and (token := inner.get(text[at:at + length])) is None:
                    length -= 1
            if token is None:
                left.add(at)
                state, before = path.pop(), begins.pop()
                at, length = before, at - before - 1
                continue
            known = table.get((state, token))
            if (known or known is None and self.follows(state, token)) and at + length not in left:
                path.append(state)
                begins.append(at)
                state, at, length = token, at + length, size
            else:
                length -= 1
        return (*path[1:], state)

    def _plain(self, text: str) -> chain:
        text = unicodedata.normalize("NFC", text)
        # Character by character, a capital sigma has one lower case only.
        text = text.replace("Σ", "σ").lower()
        # No piece reaches over white space, most of which is spaces and line ends.
        return chain.from_iterable(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str | None) -> array:
        """Token ids of a text; none for a null or empty one."""
        ids, at = array("i"), 0
        for found in self._specials.finditer(text) if text and self._specials else ():
            ids.extend(self._plain(text[at:found.start()]))
            ids.append(self.special[found[0]])
            at = found.end()
        if text:
            ids.extend(self._plain(text[at:] if at else text))
        return ids

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """For each list of ids, the labels of the arcs joined by spaces;
        unknown ids are left out."""
        labels = self._labels.take(pc.index_in(lists.flatten(), self._label_ids))
        known = np.concatenate([[0], np.cumsum(labels.is_valid().to_numpy(zero_copy_only=False))])
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(known[ends], pa.int32()), labels.drop_null()), " ")


def load(path: str) -> MergeAutomaton:
    with open(path, encoding="utf-8") as file:
        return MergeAutomaton(file.read())


def encode(spark: SparkSession, automaton: MergeAutomaton, text: Column) -> Column:
    """Token ids of a text column as an array; empty for null and empty texts."""
    shared = Shared(spark, automaton)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        values, ends = array("i"), [0]
        for text in texts:
            values.extend(shared.value.encode(text.as_py()))
            ends.append(len(values))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(values, np.int32)))

    return ids(text)


def decode(spark: SparkSession, automaton: MergeAutomaton, ids: Column) -> Column:
    """Text of an array column of token ids; empty for null and empty arrays."""
    shared = Shared(spark, automaton)

    @F.arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        return shared.value.decode(lists)

    # Spark chains a Python function to the one that feeds it. If ``ids`` has
    # other uses too, all texts would be encoded once more for the chain; the
    # expression between them prevents it.
    return texts(F.coalesce(ids, F.array().cast("array<int>")))
