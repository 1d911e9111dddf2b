"""Find benchmark items inside documents by greedy string tiling.

Words are compared without case and punctuation; in scripts without spaces each
letter is a word. A run of ``seed`` words that a document shares with an item
makes the two a pair. The pair's longest common run whose words are still free
in both texts is marked, again and again, until none of ``match`` words is left;
runs are found by their running Karp-Rabin hashes and checked word by word. An
item counts as leaked when the marked runs cover enough of it, in whatever order
they stand in the document. Items too short for a seed must stand there whole.

Items are the stated query set: they go to the tasks in blocks of bounded
size, and each block is held against all documents where they lie, so no
document is moved however common a passage is.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mergewise.llm.arrow import map_batches, texts

SEED = 5
MATCH = 3
COVERAGE = 0.8
#: Characters of items sent to the tasks at once.
BLOCK_CHARACTERS = 16_000_000
RESULT = "doc_id long, item_id long, coverage double, tiles int, longest int, first_word long"
#: Pairs of equal positions held at once while a document is compared with an item.
PAIRS = 1 << 20
#: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_LETTER = re.compile(rf"[{_UNSPACED}]")
_WORD = re.compile(r"\w+")
_MIXED = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def words(text: str) -> list[str]:
    """Lower-cased words of a text, and each letter of scripts without spaces."""
    pattern = _MIXED if not text.isascii() and _LETTER.search(text) else _WORD
    return pattern.findall(text.lower())


def running_hashes(ids: np.ndarray, match: int) -> np.ndarray:
    """Polynomial hash of each run of ``match`` word numbers."""
    count = max(len(ids) - match + 1, 0)
    out = np.zeros(count, np.uint64)
    for k in range(match):
        out = out * _BASE + ids[k : k + count].astype(np.uint64)
    return out


def longest_runs(item: np.ndarray, doc: np.ndarray, hashes: np.ndarray, match: int) -> np.ndarray:
    """Shared runs that can't be made longer: rows of length, start in ``item`` and start in ``doc``.

    ``hashes`` are the running hashes of ``doc``. Of runs with equal words of
    the item only the first ``2 * len(item) + 1`` are kept. Greedy tiling never
    needs more: tiles are at least as long as those after them and lie on
    different words of the item, so they touch at most ``2 * len(item)`` places
    where such a run could start.
    """
    own = running_hashes(item, match)
    order = np.argsort(own, kind="stable")
    keys = own[order]
    # Ends that equal nothing stop every run.
    left, right = np.r_[-1, item, -1], np.r_[-2, doc, -2]
    runs, step = np.zeros((0, 3), np.int64), max(1, PAIRS // max(len(item), 1))
    for low in range(0, len(hashes), step):
        at, there = shared_runs(keys, order, hashes[low : low + step])
        there = there + low
        first = left[at] != right[there]
        at, there = at[first], there[first]
        size, live = np.zeros(len(at), np.int64), np.arange(len(at))
        while len(live):
            live = live[left[at[live] + size[live] + 1] == right[there[live] + size[live] + 1]]
            size[live] += 1
        found = np.stack([size, at, there], axis=1)[size >= match]
        if not len(found):
            continue
        runs = np.concatenate([runs, found])
        runs = runs[np.lexsort(runs.T[::-1])]
        new = np.r_[True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)]
        number = np.arange(len(runs))
        runs = runs[number - np.maximum.accumulate(np.where(new, number, 0)) <= 2 * len(item)]
    return runs


def tile(doc: np.ndarray, item: np.ndarray, runs: np.ndarray, match: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (length, start in ``item``, start in ``doc``) out of the longest shared runs."""
    queue = [(-length, i, d) for length, i, d in runs.tolist()]
    heapq.heapify(queue)
    used_item, used_doc, tiles = np.zeros(len(item), bool), np.zeros(len(doc), bool), []
    while queue:
        length, i, d = heapq.heappop(queue)
        taken = used_item[i : i - length] | used_doc[d : d - length]
        if not taken.any():
            used_item[i : i - length] = used_doc[d : d - length] = True
            tiles.append((-length, i, d))
            continue
        free = np.flatnonzero(np.diff(np.r_[True, taken, True].astype(np.int8)))
        for s, e in zip(free[::2], free[1::2]):
            if e - s >= match:
                heapq.heappush(queue, (-int(e - s), i + int(s), d + int(s)))
    return tiles


def known_places(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of ``hashes`` that are among the sorted ``keys``."""
    if not len(keys):
        return np.zeros(0, int)
    return np.flatnonzero(keys[np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)] == hashes)


def shared_runs(keys: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (row, position) where a row of the sorted ``keys`` equals a hash of the document."""
    hits = known_places(keys, hashes)
    if not len(hits):
        return rows[:0], hits
    low = np.searchsorted(keys, hashes[hits])
    count = np.searchsorted(keys, hashes[hits], "right") - low
    at = np.repeat(low - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    return rows[at], np.repeat(hits, count)


class ItemIndex:
    """Seeds of a block of items: (id, text) pairs."""

    def __init__(self, items: list[tuple[int, str]], seed: int, match: int):
        self.seed, self.match = seed, match
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary.setdefault
        self.items = [(i, np.array([number(w, len(self.vocabulary) + 1) for w in words(t)], np.int64)) for i, t in items]
        hashes = [running_hashes(ids, seed) for _, ids in self.items]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        seeds = np.concatenate([np.zeros(0, np.uint64), *hashes])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]
        self.short: dict[int, dict[int, list[int]]] = {}
        for k, (_, ids) in enumerate(self.items):
            if 0 < len(ids) < seed:
                self.short.setdefault(len(ids), {}).setdefault(int(running_hashes(ids, len(ids))[0]), []).append(k)

    def find(self, text: str, coverage: float) -> Iterator[tuple[int, float, int, int, int]]:
        """Items that ``text`` covers: (id, coverage, tiles, longest tile, first word)."""
        known = self.vocabulary.get
        doc = np.array([known(w, 0) for w in words(text)], np.int64)
        yield from self._whole(doc)
        hashes = running_hashes(doc, self.seed)
        owners, _ = shared_runs(self.seeds, self.owner, np.unique(hashes[known_places(self.seeds, hashes)]))
        hashes = running_hashes(doc, self.match) if len(owners) else None
        for k in np.unique(owners):
            item_id, item = self.items[k]
            runs = longest_runs(item, doc, hashes, self.match)
            ends = np.bincount(runs[:, 1], minlength=len(item) + 1) - np.bincount(runs[:, 1] + runs[:, 0], minlength=len(item) + 1)
            if np.count_nonzero(np.cumsum(ends)) < coverage * len(item):
                continue
            tiles = tile(doc, item, runs, self.match)
            covered = sum(t[0] for t in tiles) / len(item)
            if covered >= coverage:
                yield item_id, covered, len(tiles), max(t[0] for t in tiles), min(t[2] for t in tiles)

    def _whole(self, doc: np.ndarray) -> Iterator[tuple[int, float, int, int, int]]:
        """Items of fewer than ``seed`` words that stand in the document as they are."""
        for length, known in self.short.items():
            hashes, first = np.unique(running_hashes(doc, length), return_index=True)
            for at in np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64))):
                start = int(first[at])
                for k in known[int(hashes[at])]:
                    item_id, item = self.items[k]
                    if (doc[start : start + length] == item).all():
                        yield item_id, 1.0, 1, length, start


def _search(batches: Iterator[pa.RecordBatch], items, seed: int, match: int, coverage: float) -> Iterator[pa.RecordBatch]:
    index = ItemIndex(items.value, seed, match)
    names = [c.split()[0] for c in RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int64()]
    for batch in batches:
        rows = [(d, *hit) for d, t in zip(batch["doc_id"].to_pylist(), texts(batch["text"])) for hit in index.find(t, coverage)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _keep(batches: Iterator[pa.RecordBatch], items, seed: int, match: int, coverage: float) -> Iterator[pa.RecordBatch]:
    index = ItemIndex(items.value, seed, match)
    for batch in batches:
        leaks = [any(longest >= seed for *_, longest, _ in index.find(t, coverage)) for t in texts(batch["text"])]
        yield batch.filter(pa.array([not leak for leak in leaks], pa.bool_()))


def _blocks(items: DataFrame) -> Iterator:
    """The items as broadcast lists of (id, text), each of bounded size."""
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARACTERS) or 1
    for k in range(blocks):
        block = [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()]
        yield items.sparkSession.sparkContext.broadcast(block)


def find_leaks(docs: DataFrame, items: DataFrame, seed: int = SEED, match: int = MATCH, coverage: float = COVERAGE) -> DataFrame:
    """One row of ``RESULT`` per document and benchmark item that it covers.

    ``items`` has ``item_id`` and ``text``. Null texts count as empty; an item
    without words is never found. Repeated rows of ``docs`` are reported each
    time.
    """
    how = {"seed": seed, "match": match, "coverage": coverage}
    parts = [map_batches(docs.select("doc_id", "text"), partial(_search, items=block, **how), RESULT) for block in _blocks(items)]
    return reduce(DataFrame.unionByName, parts)


def drop_leaking(docs: DataFrame, items: DataFrame, seed: int = SEED, match: int = MATCH, coverage: float = COVERAGE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains no benchmark item of at least ``seed`` words.

    Each row is judged by its own text. Shorter items, such as a bare "yes",
    stand in many texts by chance; ``find_leaks`` reports them, but no document
    is dropped for them.
    """
    for block in _blocks(items):
        docs = map_batches(docs, partial(_keep, items=block, seed=seed, match=match, coverage=coverage), docs.schema)
    return docs
