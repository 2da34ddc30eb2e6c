"""Benchmark decontamination: suffix arrays over the training text, searched for test passages."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import without
from hearthbook.llm.toxicity import NOT_ALPHANUMERIC
from hearthbook.llm.words import Piece, Words, find_words, pieces

WINDOW = 10
#: Words of benchmark text that one pass over the documents searches for and broadcasts (8 bytes each).
BLOCK_WORDS = 2_000_000
HITS = "n_words long, hits array<struct<start:int,end:int>>, items array<string>, longest_match int"


class TestPassages(NamedTuple):
    """The suffixes of benchmark items that hold a whole window.

    `vocabulary` has the sorted word hashes; `windows` the distinct word sequences as 1-based
    places in it, padded with 0, of `lengths` words; window w occurs in the items
    `items[owners[w]:owners[w + 1]]`, at the word `places` there.
    """

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    items: np.ndarray
    places: np.ndarray
    names: list[str]


def test_passages(names: list[str], texts: pa.Array, width: int) -> TestPassages:
    """Cut benchmark texts into their windows of `width` words; a shorter text is one window."""
    rows, lengths, items, places, hashes = [], [], [], [], []
    for piece in pieces(texts):
        words = find_words(piece.data, piece.offsets, NOT_ALPHANUMERIC)
        hashes.append(words.hashes)
        for doc in range(piece.last - piece.first):
            own = words.hashes[words.bounds[doc]:words.bounds[doc + 1]]
            n = min(width, len(own))
            if n:
                view = np.zeros((len(own) - n + 1, width), np.uint64)
                view[:, :n] = np.lib.stride_tricks.sliding_window_view(own, n)
                rows.append(view)
                lengths += [n] * len(view)
                items += [piece.first + doc] * len(view)
                places += range(len(view))
    if not rows:
        none = np.zeros(0, np.int64)
        return TestPassages(np.zeros(0, np.uint64), np.zeros((0, width), np.int64), none, np.zeros(1, np.int64), none, none, names)
    vocabulary = np.unique(np.concatenate(hashes))
    lengths = np.array(lengths)
    coded = np.searchsorted(vocabulary, np.concatenate(rows)) + 1
    coded[np.arange(width) >= lengths[:, None]] = 0
    windows, which = np.unique(coded, axis=0, return_inverse=True)
    order = np.argsort(which.ravel(), kind="stable")
    owners = np.searchsorted(which.ravel()[order], np.arange(len(windows) + 1))
    return TestPassages(vocabulary, windows, (windows > 0).sum(axis=1), owners, np.array(items)[order],
                        np.array(places)[order], names)


def suffix_array(words: Words, test: TestPassages) -> tuple[np.ndarray, np.ndarray]:
    """Word positions sorted by the words that follow them in their document, and those words.

    A suffix is sorted by as many words as a window has. Suffixes that begin with a word of no
    benchmark text before the shortest window ends can't hold a window and are left out.
    """
    width, shortest = test.windows.shape[1], int(test.lengths.min())
    place = np.searchsorted(test.vocabulary, words.hashes)
    place[place == len(test.vocabulary)] = 0
    code = np.where(test.vocabulary[place] == words.hashes, place + 1, 0)
    n = len(code)
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(n)
    unknown = np.concatenate([[0], np.cumsum(code == 0)])
    at = np.flatnonzero(left >= shortest)
    at = at[unknown[at + shortest] == unknown[at]]
    steps = np.arange(width)
    following = np.where(steps < left[at, None], code[np.minimum(at[:, None] + steps, n - 1)], 0)
    order = np.lexsort(following.T[::-1])
    return at[order], following[order]


def _search(sorted_rows: np.ndarray, test: TestPassages, upper: bool) -> np.ndarray:
    """Binary search of all windows at once: the first suffix not below (or, upper, above) each window."""
    low = np.zeros(len(test.windows), np.int64)
    high = np.full(len(test.windows), len(sorted_rows))
    inside = np.arange(test.windows.shape[1]) < test.lengths[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        differ = np.where(inside, sorted_rows[np.minimum(middle, len(sorted_rows) - 1)] - test.windows, 0)
        sign = np.take_along_axis(differ, (differ != 0).argmax(axis=1)[:, None], 1)[:, 0]
        below = open_ & ((sign <= 0) if upper else (sign < 0))
        low = np.where(below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[i], starts[i] + 1, ... for counts[i] numbers each."""
    return np.repeat(starts - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())


def find_passages(piece: Piece, test: TestPassages) -> tuple[Words, dict[int, tuple[list, list, int]]]:
    """The piece's words, and by document: spans of hit words, names of the items found, longest match."""
    words = find_words(piece.data, piece.offsets, NOT_ALPHANUMERIC)
    found: dict[int, tuple[list, list, int]] = {}
    if not len(test.windows) or not len(words.hashes):
        return words, found
    positions, following = suffix_array(words, test)
    if not len(positions):
        return words, found
    low, high = _search(following, test, upper=False), _search(following, test, upper=True)
    window = np.repeat(np.arange(len(low)), high - low)
    at = positions[_spread(low, high - low)]
    if not len(at):
        return words, found
    # Hit words, as runs within a document.
    edge = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edge, at, 1)
    np.add.at(edge, at + test.lengths[window], -1)
    hit = np.cumsum(edge[:-1]) > 0
    first_of_doc = np.zeros(len(hit), bool)
    first_of_doc[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    begins = np.flatnonzero(hit & (first_of_doc | ~np.concatenate([[False], hit[:-1]])))
    ends = np.flatnonzero(hit & np.concatenate([first_of_doc[1:] | ~hit[1:], [True]])) + 1
    # Each occurrence for each item that has the window; neighbours on one diagonal form one match.
    owners = test.owners[window + 1] - test.owners[window]
    entry = _spread(test.owners[window], owners)
    item, place = test.items[entry], test.places[entry]
    at, length = np.repeat(at, owners), np.repeat(test.lengths[window], owners)
    order = np.lexsort((at, at - place, item))
    item, diagonal, at, length = item[order], (at - place)[order], at[order], length[order]
    starts = np.concatenate([[True], (item[1:] != item[:-1]) | (diagonal[1:] != diagonal[:-1]) | (at[1:] != at[:-1] + 1)])
    heads = np.flatnonzero(starts)
    run = np.diff(np.append(heads, len(at))) + length[heads] - 1
    owner = np.searchsorted(words.bounds, at[heads], side="right") - 1
    for doc in np.unique(owner):
        mine = owner == doc
        a, b = np.searchsorted(begins, words.bounds[doc:doc + 2])
        spans = [{"start": int(s - words.bounds[doc]), "end": int(e - words.bounds[doc])}
                 for s, e in zip(begins[a:b], ends[a:b])]
        names = sorted({test.names[i] for i in item[heads[mine]]} - {None})
        found[int(doc)] = (spans, names, int(run[mine].max()))
    return words, found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, text: str = "text",
                            doc_id: str = "doc_id", item_id: str = "item_id") -> DataFrame:
    """Verbatim benchmark passages in each document: doc_id, n_words, hits, items, longest_match, n_hit.

    Words are runs of letters, digits and non-ASCII characters, without the case of A-Z. A
    passage is `width` words in a row of a benchmark text, or all its words if it has fewer.
    `hits` are the document's word spans covered by passages, `items` the ids (as text, sorted) of
    the benchmark texts they come from, longest_match the most words in a row shared with one.

    Every task builds suffix arrays over its own documents, a few megabytes at a time, and looks up
    all test passages by binary search; no document is shuffled. The benchmark is broadcast in
    blocks of about BLOCK_WORDS words; a larger one takes one pass over the documents for each block,
    and its rows are then combined by id and text. There is one row for each row of `docs`. Null and empty texts have no words and no hits;
    items without words never occur; passages of items without an id are hits, but not in `items`.
    """
    spark = docs.sparkSession
    tests = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where(
        F.col("text").isNotNull())
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // (BLOCK_WORDS * 2)))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, {HITS}"
    parts = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(
            test_passages(own["item"].to_pylist(), own["text"].combine_chunks(), width))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for piece in pieces(batch.column(2)):
                    words, found = find_passages(piece, shared.value)
                    none = ([], [], 0)
                    spans, items, longest = zip(*[found.get(i, none) for i in range(piece.last - piece.first)])
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0)[piece.first:piece.last], batch.column(1)[piece.first:piece.last],
                        pa.array(np.diff(words.bounds).astype(np.int64)),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        pa.array(items, pa.list_(pa.string())), pa.array(longest, pa.int32()),
                    ], ["doc_id", "text_hash", "n_words", "hits", "items", "longest_match"])

        text_hash = F.xxhash64("text") if blocks > 1 else F.lit(0).cast("long")
        parts.append(rows.select("doc_id", text_hash.alias("text_hash"), "text").mapInArrow(search, schema))
    result = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            result = result.unionAll(part)
        result = result.groupBy("doc_id", "text_hash").agg(
            F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
            F.max("longest_match").alias("longest_match"), (F.count(F.lit(1)) / blocks).cast("int").alias("_copies"))
        # Rows that repeat id and text were combined too: each comes back as often as it was there.
        result = result.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copies", "_copy")
    # Spans of several blocks may overlap: count each word once.
    covered = F.aggregate(
        F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda done, span: F.struct(
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], done["end"]))).alias("n"),
            F.greatest(span["end"], done["end"]).alias("end")))
    return result.drop("text_hash").withColumn("n_hit", covered["n"].cast("long"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = find_benchmark_passages(docs, benchmark, text=text, doc_id=doc_id)
    return without(docs, found.where(F.col("n_hit") > 0), doc_id)
