"""Licence statements and notices in documents.

All licence texts make up one suffix automaton over their words.  Documents stream
through it: after every word it knows the longest run of words, ending there, that
stands in some licence text (the matching statistics).  Long runs are chained, in the
order of a licence text, to spans that cover it in whole or in part, so a notice is
found although names and years were filled in or words left out.

Words that begin no pair of adjacent words of any licence text are passed over in bulk,
which leaves the automaton few words to read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.blocks import PLAIN_WORDS, Slice, text_slices, words_of
from coursepulse.llm.licence_texts import PHRASES, TEMPLATES

#: A run of fewer words tells nothing, unless it is a phrase that names a licence.
LONG_MATCH = 3
#: Words between two runs of one licence text, such as names that were filled in.
GAP = 12
#: Share of a licence text's words that a span must cover.
COVERED = 0.8

_FOUND = "n_words long, phrases array<struct<label:string,word:int>>, spans array<struct<label:string,start:int,end:int,covered:double>>"


def plain_words(text: str) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))


@dataclass
class Automaton:
    """Suffix automaton of several word sequences.

    State 0 is the empty run.  ``size`` is the longest run of a state, ``link`` the state
    of its longest suffix that occurs in more places, ``next`` where a word leads, and
    ``places`` the ends of the state's runs, as (sequence, words up to there).
    """

    size: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    places: list[set[tuple[int, int]]] = field(default_factory=lambda: [set()])

    def _state(self, size: int, link: int, following: dict[int, int]) -> int:
        self.size.append(size)
        self.link.append(link)
        self.next.append(following)
        self.places.append(set())
        return len(self.size) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of the runs that are one ``word`` longer than those of ``before``,
        taken out of a state with longer runs if need be."""
        state = self.next[before][word]
        if self.size[state] == self.size[before] + 1:
            return state
        shorter = self._state(self.size[before] + 1, self.link[state], dict(self.next[state]))
        self.link[state] = shorter
        while before >= 0 and self.next[before].get(word) == state:
            self.next[before][word] = shorter
            before = self.link[before]
        return shorter

    def _append(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.size[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, sequences: Sequence[Sequence[int]]) -> Automaton:
        made = cls()
        for words in sequences:
            state = 0
            for word in words:
                state = made._append(state, word)
        for number, words in enumerate(sequences):
            state = 0
            for end, word in enumerate(words, 1):
                state = made.next[state][word]
                at = state
                while at > 0:
                    made.places[at].add((number, end))
                    at = made.link[at]
        return made

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """The matching statistics: for every word the state and the length of the
        longest run that ends there and occurs in some sequence."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.size[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class _Licences:
    """The licence texts, ready to be looked up."""

    def __init__(self) -> None:
        texts = [*((label, plain_words(phrase)) for phrase, label in PHRASES.items()), *((label, plain_words(text)) for label, text in TEMPLATES)]
        vocabulary = sorted({word for _, words in texts for word in words})
        hashes = words_of(Slice(0, 1, np.frombuffer(" ".join(vocabulary).encode(), dtype=np.uint8), np.array([0, len(" ".join(vocabulary).encode())])), PLAIN_WORDS).hashes
        self.hashes, order = np.sort(hashes), np.argsort(hashes)
        number = {vocabulary[k]: place for place, k in enumerate(order)}
        self.labels = [label for label, _ in texts]
        sequences = [[number[word] for word in words] for _, words in texts]
        self.lengths = list(map(len, sequences))
        self.automaton = Automaton.of(sequences)
        # The phrases that end wherever a state's longest run does.
        self.named: list[list[int]] = [[] for _ in self.automaton.size]
        for state in sorted(range(1, len(self.named)), key=self.automaton.size.__getitem__):
            whole = [text for text, end in self.automaton.places[state] if text < len(PHRASES) and end == self.lengths[text] == self.automaton.size[state]]
            self.named[state] = whole + self.named[self.automaton.link[state]]
        self.pairs = np.zeros((len(vocabulary) + 1,) * 2, dtype=np.int8)
        for k, words in enumerate(sequences):
            for pair in zip(words, words[1:], strict=False):
                self.pairs[pair] |= 1
            if k < len(PHRASES):
                self.pairs[words[0], words[1]] |= 2

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers; unknown words share the number after the last."""
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place, len(self.hashes))

    def stretches(self, numbers: np.ndarray, row: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words, as (start, end), whose adjacent pairs all stand in licence
        texts, if long enough to match or with a pair that begins a phrase."""
        kind = self.pairs[numbers[:-1], numbers[1:]] * (row[:-1] == row[1:])
        edges = np.flatnonzero(np.diff(np.r_[0, kind > 0, 0]))
        begins, ends = edges[::2], edges[1::2]
        phrases = np.r_[0, np.cumsum(kind >= 2)]
        wanted = (ends - begins + 1 >= LONG_MATCH) | (phrases[ends] > phrases[begins])
        return zip(begins[wanted].tolist(), (ends[wanted] + 1).tolist(), strict=True)

    def search(self, numbers: np.ndarray, first: int, phrases: list[tuple[str, int]], runs: list[tuple[int, int, int]]) -> None:
        """Adds the phrases of a stretch that starts at word ``first``, and its long
        runs as (start, end, state)."""
        found = list(self.automaton.matches(numbers.tolist()))
        for k, (state, length) in enumerate(found):
            phrases += [(self.labels[text], first + k + 1 - self.lengths[text]) for text in self.named[state] if self.lengths[text] <= length]
            if length >= LONG_MATCH and (k + 1 == len(found) or found[k + 1][1] <= length):
                runs.append((first + k + 1 - length, first + k + 1, state))

    def spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Chains the runs of a document to spans, (label, start, end, share covered).  Where
        spans of several licence texts overlap, the one with most words counts."""
        open_, closed = {}, []
        for start, end, state in runs:
            for text in {text for text, _ in self.automaton.places[state]}:
                chain = open_.get(text)
                ends = sorted(e for t, e in self.automaton.places[state] if t == text)
                if chain and start - chain["end"] <= GAP:
                    new = end - max(start, chain["end"])
                    onward = next((e for e in ends if e - new >= chain["place"]), None)
                    if onward is not None:
                        chain.update(end=end, place=onward, words=chain["words"] + new)
                        continue
                if chain:
                    closed.append((text, chain))
                open_[text] = {"start": start, "end": end, "place": ends[0], "words": end - start}
        closed += open_.items()
        whole = sorted((-chain["words"], -chain["words"] / self.lengths[text], chain["start"], chain["end"], self.labels[text]) for text, chain in closed if chain["words"] >= COVERED * self.lengths[text])
        chosen: list[tuple[str, int, int, float]] = []
        taken = np.zeros(max((x[3] for x in whole), default=0), dtype=bool)
        for _, share, start, end, label in whole:
            if not taken[start:end].any():
                taken[start:end] = True
                chosen.append((label, start, end, -share))
        return sorted(chosen, key=lambda span: span[1:])


def _scan(n_kept: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licences = _Licences()
        kinds = [pa.int64(), pa.list_(pa.struct([("label", pa.string()), ("word", pa.int32())])), pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("covered", pa.float64())]))]
        for batch in batches:
            n_words = np.zeros(batch.num_rows, dtype=np.int64)
            phrases: list[list] = [[] for _ in range(batch.num_rows)]
            runs: dict[int, list] = {}
            for texts in text_slices(batch.column("text")):
                words = words_of(texts, PLAIN_WORDS)
                n_words[texts.first : texts.last] = words.counts
                heads = np.cumsum(words.counts) - words.counts
                row = np.repeat(np.arange(len(words.counts)), words.counts)
                numbers = licences.numbers(words.hashes)
                for first, last in licences.stretches(numbers, row):
                    mine = int(row[first])
                    licences.search(numbers[first:last], first - int(heads[mine]), phrases[texts.first + mine], runs.setdefault(texts.first + mine, []))
            spans = [[dict(zip(("label", "start", "end", "covered"), span, strict=True)) for span in licences.spans(runs[k])] if k in runs else [] for k in range(batch.num_rows)]
            found = [n_words, [[{"label": label, "word": word} for label, word in sorted(x, key=lambda p: p[1])] for x in phrases], spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *map(pa.array, found, kinds)], names=[*batch.schema.names[:n_kept], "n_words", "phrases", "spans"])

    return scan


def licence_spans(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Where each row of ``docs(text, ...)`` names or states a licence.

    Returns the columns ``keep`` and ``n_words``, ``phrases`` (every place of a phrase of
    ``PHRASES``, with its first word) and ``spans`` (statements and notices, with the
    share of the licence text that they cover).  Words are runs of letters and digits,
    A-Z taken as a-z, and are numbered from 0; ends are exclusive.

    Null and empty texts have no words and nothing found.  Every row is answered,
    repeated ones too.
    """
    rows = docs.select(*keep, F.col("text").cast("string").alias("text") if "text" not in keep else F.col("text"))
    fields = "".join(f"`{name}` {rows.schema[name].dataType.simpleString()}, " for name in keep)
    return rows.mapInArrow(_scan(len(keep)), fields + _FOUND)


def listed(labels: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")
