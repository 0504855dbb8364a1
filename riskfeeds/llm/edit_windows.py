"""Benchmark passages in documents, edits included, through an embedding of edit distance.

A random walk reads a window of words: at each step it notes the word that it stands on, and a random
bit of step and word says whether it moves on (Chakraborty, Goldenberg and Koucky, 2016). Two windows that
differ by few edits fall into step again after each, so their notes agree in most places. Notes at a few
sampled steps are a key, and windows of a document meet the items of equal key. Walks with other
random bits and samples are added until edited trial passages, of every length that the items
have, are found with the target recall. Every meeting is then checked by exact edit distance.

Items are read from each of their words on, so one window of an edited passage suffices.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
#: Share of trial passages, with all allowed edits, that must be found, and how many are tried for each length.
RECALL, TRIALS = 0.98, 400
#: Size of the table that tells which first two notes occur.
PAIRS = 2**20
#: Different places that a key's notes must come from. Of ten words with two edits, three in a row are unchanged.
PLACES = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Items that are searched for in one pass over the documents.
ITEMS_A_PASS = 20_000
#: Texts whose windows are looked up together.
TEXTS_AT_ONCE = 500
LEAKS = "array<struct<item_id:bigint,start:int,end:int,edits:int>>"


def words_of(text: str | None) -> list[str]:
    """Lower-cased words. Where that changes the text's length, words are found before they change, so that
    a word has the same place in both."""
    text = text or ""
    low = text.lower()
    return WORD.findall(low) if len(low) == len(text) else [word.lower() for word in WORD.findall(text)]


def edit_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits that turn ``item`` into some stretch of ``words``, and where it begins and ends."""
    steps = np.arange(len(words) + 1)
    cost, begin = np.zeros(len(words) + 1, np.int64), steps.copy()
    for k, word in enumerate(item, 1):
        change = cost[:-1] + (words != word)
        drop = cost[1:] + 1
        new = np.concatenate([[k], np.minimum(change, drop)])
        source = np.concatenate([[0], np.where(change <= drop, begin[:-1], begin[1:])])
        # Insertions: the cheapest earlier column plus its distance.
        key = (new - steps) * (len(words) + 1) + (len(words) - steps)
        best = len(words) - np.minimum.accumulate(key) % (len(words) + 1)
        cost, begin = new[best] + steps - best, source[best]
    end = int(cost.argmin())
    return int(cost[end]), int(begin[end]), end


def allowed_edits(words: int, similarity: float) -> int:
    return int(words * (1 - similarity) + 1e-9)


@dataclass
class Walk:
    """One random walk with its sampled steps, and the items' windows by key (``windows`` has the item and the
    word that a window begins at; ``bounds`` says where those of each key begin)."""

    moves: np.ndarray
    sampled: np.ndarray
    pairs: np.ndarray | None = None
    keys: np.ndarray | None = None
    windows: np.ndarray | None = None
    bounds: np.ndarray | None = None

    @classmethod
    def draw(cls, rng: np.random.Generator, samples: int, words: int) -> "Walk":
        steps = 2 * samples
        moves = rng.integers(0, 2, (steps, words + 1), dtype=np.uint8)
        moves[:, 0] = 0  # walks end where a text does
        return cls(moves, np.sort(rng.choice(np.arange(1, steps + 1), samples - 1, replace=False)))

    def read(self, text: np.ndarray, begins: np.ndarray, known: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the windows of ``text`` that begin at ``begins``, and their beginnings; none for windows that
        the text's end cuts short, or whose notes are of too few words: common words would meet everywhere. With ``known``, only windows whose first two notes some item has."""
        at, key, done = begins, text[begins].astype(np.uint64), 0
        places = np.ones(len(begins), np.int8)
        for place, step in enumerate(self.sampled.tolist()):
            before = at
            for move in self.moves[done:step]:
                at = at + move[text[at]]
            done, note, places = step, text[at], places + (at > before)
            key = key * MIX + note.astype(np.uint64)
            on = note > 0
            if known and not place:
                on &= self.pairs[key % np.uint64(PAIRS)]
            at, key, begins, places = at[on], key[on], begins[on], places[on]
        enough = places >= min(PLACES, len(self.sampled) + 1)
        return key[enough], begins[enough]

    def file(self, text: np.ndarray, windows: np.ndarray) -> None:
        """Files all windows of the items in ``text``; ``windows`` has item and place of each word."""
        # A first pair may be of one word.
        begins = np.flatnonzero(text)
        at = begins
        for move in self.moves[: self.sampled[0] if len(self.sampled) else 0]:
            at = at + move[text[at]]
        self.pairs = np.zeros(PAIRS, bool)
        self.pairs[(text[begins].astype(np.uint64) * MIX + text[at].astype(np.uint64)) % np.uint64(PAIRS)] = True
        keys, begins = self.read(text, np.flatnonzero(text))
        order = np.argsort(keys, kind="stable")
        self.keys, counts = np.unique(keys, return_counts=True)
        self.windows, self.bounds = windows[begins[order]], np.append(0, np.cumsum(counts))

    def meetings(self, text: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """(item, place where it would begin, place of the window) of all equal keys."""
        keys, begins = self.read(text, begins, known=True)
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        same = self.keys[found] == keys
        found, begins = found[same], begins[same]
        n = self.bounds[found + 1] - self.bounds[found]
        at = np.repeat(begins, n)
        item, place = self.windows[np.repeat(self.bounds[found] - np.cumsum(n) + n, n) + np.arange(len(at))].T
        return np.stack([item, at - place, at], axis=1)


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    """Texts one after another, with a zero behind each."""
    return np.concatenate([part for own in texts for part in (own, [0])] or [np.zeros(1, np.int64)]).astype(np.int64)


def _owners(texts: list[np.ndarray]) -> np.ndarray:
    return np.repeat(np.arange(len(texts)), [len(own) + 1 for own in texts])


def _edited(rng: np.random.Generator, text: np.ndarray, edits: int, words: int) -> np.ndarray:
    own = text.tolist()
    for _ in range(edits):
        at, kind = int(rng.integers(len(own))), int(rng.integers(3))
        own[at : at + (kind != 0)] = [int(rng.integers(1, words + 1))] * (kind != 1)
    return np.array(own, np.int64)


def walks(items: list[np.ndarray], numbers: list[int], samples: int, words: int, similarity: float, recall: float) -> list[Walk]:
    """As many walks with ``samples`` notes as reach the recall for each length of the items."""
    rng = np.random.default_rng(samples)
    lengths = np.repeat(np.unique([len(own) for own in items]), TRIALS)
    spread = max(words, 1000)
    trials = [rng.integers(1, spread + 1, n) for n in lengths]
    changed = [_edited(rng, own, allowed_edits(len(own), similarity), spread) for own in trials]
    sides = [(text, _owners(own), np.flatnonzero(text)) for own in (trials, changed) for text in [_joined(own)]]
    missed = np.ones(len(trials), bool)
    text = _joined(items)
    windows = np.concatenate([np.column_stack([np.full(len(own) + 1, k), np.arange(len(own) + 1)]) for k, own in zip(numbers, items)])
    found = []
    while min(1 - missed.reshape(-1, TRIALS).mean(1)) < recall:
        walk = Walk.draw(rng, samples, spread)
        one, other = (
            key ^ (owner[begins].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) for t, owner, starts in sides for key, begins in [walk.read(t, starts)]
        )
        begins = walk.read(sides[0][0], sides[0][2])[1]
        missed[sides[0][1][begins[np.isin(one, other)]]] = False
        walk.file(text, windows)
        found.append(walk)
    return found


@dataclass
class ItemIndex:
    """Items prepared for the search: word numbers, item ids and texts, the edits each may have, and walks."""

    vocabulary: dict[str, int]
    ids: list[int | None]
    items: list[np.ndarray]
    spare: list[int]
    walks: list[Walk]

    @classmethod
    def build(cls, items: list[tuple[int | None, str | None]], similarity: float = 0.8, recall: float = RECALL) -> "ItemIndex":
        vocabulary: dict[str, int] = {}
        index = cls(vocabulary, [], [], [], [])
        for item, words in dict.fromkeys((item, tuple(words_of(text))) for item, text in items):
            if words:
                index.ids.append(item)
                index.items.append(np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.int64))
                index.spare.append(allowed_edits(len(words), similarity))
        # More items need longer keys; short items have room for few notes.
        most = 3 + int(np.ceil(np.log10(1 + sum(map(len, index.items))) / 2))
        unchanged = [-(-(len(own) - edits) // (edits + 1)) for own, edits in zip(index.items, index.spare)]
        notes = np.array([max(min(PLACES, run), min(most, len(own) // 3)) for own, run in zip(index.items, unchanged)], np.int64)
        for samples in np.unique(notes).tolist():
            numbers = np.flatnonzero(notes == samples).tolist()
            index.walks += walks([index.items[k] for k in numbers], numbers, samples, len(vocabulary), similarity, recall)
        return index

    def meetings(self, text: np.ndarray) -> np.ndarray:
        """(item, place in ``text`` where it would begin, place of the window) of all windows that meet. An item
        whose first words are missing would begin before its document. A zero follows each document."""
        begins = np.flatnonzero(text)
        return np.concatenate([np.zeros((0, 3), np.int64), *(walk.meetings(text, begins) for walk in self.walks)])

    def leaks(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text, the items within the allowed edits, each at its best place."""
        if not self.items:
            return [[] for _ in texts]
        number = self.vocabulary.get
        words = [np.array([number(w, 0) for w in words_of(one)], np.int64) for one in texts]
        ends = np.cumsum([len(own) + 1 for own in words])
        best: list[dict[int, tuple[int, int, int]]] = [{} for _ in texts]
        last, here = (-1, -1, 0), np.zeros(len(self.vocabulary) + 1, bool)
        met = self.meetings(_joined(words))
        met[:, 2] = np.searchsorted(ends, met[:, 2], "right")
        for item, doc, begin in np.unique(met[:, [0, 2, 1]], axis=0).tolist():
            own, spare = self.items[item], self.spare[item]
            if (doc, item) == last[:2] and begin - last[2] <= spare // 2:
                continue  # the stretch searched below holds this place too
            last = (doc, item, begin)
            begin -= int(ends[doc]) - len(words[doc]) - 1
            at = max(0, begin - 2 * spare)
            near = words[doc][at : max(0, begin + len(own) + 2 * spare)]
            here[near] = True
            missing = len(own) - np.count_nonzero(here[own])
            here[near] = False
            if missing > spare:
                continue  # each of the missing words takes an edit
            edits, a, b = edit_distance(own, near)
            if edits <= spare and (item not in best[doc] or edits < best[doc][item][0]):
                best[doc][item] = (edits, at + a, at + b)
        return [self._placed(one, own) for one, own in zip(texts, best)]

    def _placed(self, text: str | None, best: dict[int, tuple[int, int, int]]) -> list[dict]:
        places = [m.span() for m in WORD.finditer(text)] if best else []
        return [
            {"item_id": self.ids[item], "start": places[a][0], "end": places[b - 1][1], "edits": edits}
            for item, (edits, a, b) in sorted(best.items())
        ]


def indexes(benchmark: DataFrame, similarity: float) -> list[ItemIndex]:
    """The items of ``benchmark`` (item_id, text), at most ``ITEMS_A_PASS`` in each index. Every
    text of an item_id counts, and so do texts without one. Texts without words are left out."""
    found, part = [], []
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        part.append(tuple(row))
        if len(part) == ITEMS_A_PASS:
            found.append(ItemIndex.build(part, similarity))
            part = []
    return [*found, ItemIndex.build(part, similarity)] if part or not found else found


def leaks(text: Column, index: ItemIndex) -> Column:
    """The benchmark items in each text: item_id, start and end (in characters), and the number of word
    edits. None for null and empty texts."""

    @F.pandas_udf(LEAKS)
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            found += index.leaks(texts.iloc[at : at + TEXTS_AT_ONCE].tolist())
        return pd.Series(found, dtype=object)

    return find(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id, item_id, start, end and edits of every benchmark item in every text of ``docs``; documents
    without any have no row. An item of n words may differ by n * (1 - similarity) edits. An item_id
    with several texts has a row for each one found, and so has each of repeated documents."""
    parts = [docs.select("doc_id", F.explode(leaks(F.col("text"), index)).alias("leak")) for index in indexes(benchmark, similarity)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("doc_id", "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for index in indexes(benchmark, similarity):
        docs = docs.filter(F.size(leaks(F.col("text"), index)) == 0)
    return docs
