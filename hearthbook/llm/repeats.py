"""Verbatim repeats: byte strings that also start earlier in the corpus, found with a run-length index.

Every window of `length` bytes has a key, the smallest hash among its short substrings, so equal
windows have equal keys wherever they stand. Windows in a row mostly share their key, and form a strip.
Only strips whose key occurs elsewhere are gathered, by key, and only those that differ from
each other need to be searched. They are highly repetitive, which is what a Burrows-Wheeler
transform stored as runs is made for (Gagie, Navarro and Prezza, 2020).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored
from hearthbook.llm.words import _powers_to, hash_ids, mix, pieces

SEED_BYTES = 32
INDEX_BYTES = 2_000_000

_codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) | np.uint64(1)


class Strips(NamedTuple):
    """Runs of at most `length` - SEED_BYTES + 1 windows with one key: document, first byte there, windows.

    `periodic` has (key, document) of places where a key comes again so soon that one strip may hold
    the same window twice."""

    keys: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    periodic: tuple[np.ndarray, np.ndarray]


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each `width` values in a row, by doubling."""
    span = 1
    while 2 * span <= width:
        values = choose(values[:-span], values[span:])
        span *= 2
    return choose(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def key_strips(data: np.ndarray, offsets: np.ndarray, length: int) -> Strips:
    """Cut documents into strips of windows that share a key."""
    none = np.zeros(0, np.int64)
    count = len(data) - length + 1
    if count <= 0:
        return Strips(np.zeros(0, np.uint64), none, none, none, (np.zeros(0, np.uint64), none))
    seed = min(SEED_BYTES, length)
    up, down = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_codes[data] * up[:len(data)], out=sums[1:])
    seeds = mix((sums[seed:] - sums[:-seed]) * down[:len(data) - seed + 1])
    width = length - seed + 1
    low = _sliding(np.minimum, seeds, width)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    # A seed is the least of some window if the highest minimum over it is its own value.
    edge = np.zeros(width - 1, np.uint64)
    least = np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, low, edge]), width) == seeds)
    again = least[1:][(seeds[least[1:]] == seeds[least[:-1]]) & (np.diff(least) < width)]
    periodic = seeds[again], doc[again]
    doc = doc[:count]
    inside = offsets[doc + 1] - np.arange(count) >= length
    new = np.ones(count, bool)
    new[1:] = (low[1:] != low[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(inside & new)
    stop = np.append(np.flatnonzero(new | ~inside), count)
    windows = stop[np.searchsorted(stop, starts, side="right")] - starts
    parts = -(-windows // width)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + nth * width
    left = np.minimum(np.repeat(windows, parts) - nth * width, width)
    return Strips(low[first], doc[first], first - offsets[doc[first]], left, periodic)


class RunLengthIndex:
    """A run-compressed Burrows-Wheeler transform of many short strings, sampled at the ends of its runs.

    Suffixes are sorted, the character before each is written down, and equal neighbours become one
    run. The step from a suffix to the one a character longer moves whole runs at once, so a run needs
    one number for it. For each group of suffixes that begin with the same `length` bytes, the
    place of the earliest is kept; the suffix array itself is dropped.
    """

    def __init__(self, strings: list[bytes], length: int):
        sizes = np.array([len(s) for s in strings])
        self.ends = np.cumsum(sizes + 1) - 1
        text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int64) + 1
        text[self.ends] = 0
        n = len(text)
        own_end = np.repeat(self.ends, sizes + 1)
        place = np.arange(n)

        def ahead(rank: np.ndarray, steps: int) -> np.ndarray:
            """The rank `steps` later in the same string, 0 past its end."""
            at = place + steps
            return np.where(at <= own_end, rank[np.minimum(at, n - 1)], 0)

        same, packed = None, np.zeros(n, np.int64)
        covered = max(min(7, length - 1), 1)
        for step in range(covered):
            packed = packed * 257 + ahead(text, step)
        rank = np.unique(packed, return_inverse=True)[1] + 1
        while covered <= max(sizes.max(), length):
            if covered < length <= 2 * covered:
                same = np.unique(rank * (n + 2) + ahead(rank, length - covered), return_inverse=True)[1]
            packed, most = rank * (n + 2) + ahead(rank, covered), int(rank.max()) + 1
            # Three ranks side by side save a sort, where they fit into 64 bits and don't pass over `length`.
            parts = 3 if most ** 3 < 1 << 63 and not 2 * covered < length <= 3 * covered else 2
            if parts == 3:
                packed = (rank * most + ahead(rank, covered)) * most + ahead(rank, 2 * covered)
            rank = np.unique(packed, return_inverse=True)[1] + 1
            covered *= parts
        order = np.argsort(rank * n + place)
        before = text[order - 1].astype(np.int16)
        self.run_starts = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]]))
        step = np.empty(n, np.int64)
        step[np.argsort(before, kind="stable")] = place
        self.run_steps = step[self.run_starts]
        self.group_starts = np.flatnonzero(np.concatenate([[True], np.diff(same[order]) != 0]))
        self.earliest = np.minimum.reduceat(order, self.group_starts)
        self.last_suffix = np.empty(n, np.int64)
        self.last_suffix[order] = place
        self.last_suffix = self.last_suffix[self.ends]
        self.sizes, self.length = sizes, length

    def repeated_windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(string, offset) of each window that occurs earlier in the index.

        All strings are streamed from their last byte to their first, side by side. Their matching
        statistics follow from the group that the current suffix lies in.
        """
        strings, offsets = [], []
        at, left, own = self.last_suffix, self.sizes.copy(), np.arange(len(self.sizes))
        while len(own):
            # Places in ascending order are looked up much faster.
            order = np.argsort(at)
            at, left, own = at[order], left[order], own[order]
            run = np.searchsorted(self.run_starts, at, side="right") - 1
            at, left = self.run_steps[run] + at - self.run_starts[run], left - 1
            whole = self.sizes[own] - left >= self.length
            if whole.any():
                string, offset = own[whole], left[whole]
                group = np.searchsorted(self.group_starts, at[whole], side="right") - 1
                hit = self.earliest[group] < self.ends[string] - self.sizes[string] + offset
                strings.append(string[hit])
                offsets.append(offset[hit])
            going = left > 0
            at, left, own = at[going], left[going], own[going]
        return np.concatenate(strings), np.concatenate(offsets)


def _all_strips(rows: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for piece in pieces(batch.column(1)):
                strips = key_strips(piece.data, piece.offsets, length)
                # A periodic place counts as another strip of its key.
                keys, docs = strips.periodic
                starts = np.concatenate([strips.starts, np.full(len(keys), -1)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hash_ids(np.concatenate([strips.keys, keys]))),
                     pa.array(ids[piece.first:piece.last][np.concatenate([strips.docs, docs])]), pa.array(starts)],
                    ["key", "text_id", "start"])

    return rows.select("text_id", "text").mapInArrow(cut, "key long, text_id long, start int")


def _shared_keys(strips: DataFrame) -> DataFrame:
    """(text_id, key) of strips whose key also occurs elsewhere. Rows come sorted by key, so the
    first row of the current key is all that is kept between batches."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key = None
        for batch in batches:
            if not len(batch):
                continue
            key, text, start = (c.to_numpy() for c in batch.columns)
            heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(key))))
            first_text, first_start = text[heads].copy(), start[heads].copy()
            told = np.zeros(len(heads), bool)
            if open_key is not None and open_key[0] == key[0]:
                _, first_text[0], first_start[0], told[0] = open_key
            other = (text != first_text[group]) | (start != first_start[group])
            shared = np.zeros(len(heads), bool)
            shared[group[other]] = True
            fresh = shared & ~told
            open_key = (key[-1], first_text[-1], first_start[-1], told[-1] or shared[-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([text[other], first_text[fresh]])),
                                              pa.array(np.concatenate([key[other], key[heads][fresh]]))], ["text_id", "key"])

    return strips.repartition("key").sortWithinPartitions("key").mapInArrow(find, "text_id long, key long")


SPANS = "text_id long, start int, end int"


def _shared_strips(docs: DataFrame, length: int) -> DataFrame:
    """The strips of `docs` (doc_id, text_id, text, keys) with one of the document's shared keys, with their bytes.

    Of equal strips in one batch only the earliest keeps its bytes: the others surely start later.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, firsts = [], {}
            for piece in pieces(batch.column(2)):
                strips = key_strips(piece.data, piece.offsets, length)
                text = piece.data.tobytes()
                ids, texts, shared = (batch.column(c)[piece.first:piece.last].to_pylist() for c in (0, 1, 3))
                shared = [set(keys) for keys in shared]
                for key, doc, start, windows in zip(hash_ids(strips.keys).tolist(), *(x.tolist() for x in strips[1:4])):
                    if key in shared[doc]:
                        at = int(piece.offsets[doc]) + start
                        data = text[at:at + windows + length - 1]
                        own = [key, ids[doc], texts[doc], start, len(data), data]
                        earlier = firsts.setdefault(data, own)
                        if earlier is not own:
                            if earlier[1:4] > own[1:4]:
                                firsts[data], own[5], earlier[5] = own, data, None
                            else:
                                own[5] = None
                        rows.append(own)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 6, kinds)],
                                             ["key", "doc_id", "text_id", "start", "size", "bytes"])

    return docs.select("doc_id", "text_id", "text", "keys").mapInArrow(
        cut, "key long, doc_id long, text_id long, start int, size int, bytes binary")


def _search(strips: list[tuple[int, int, int, int, bytes]], length: int) -> list[tuple[int, int, int]]:
    """Spans (text_id, start, end) that start earlier elsewhere, of strips (key, doc_id, text_id, start, bytes)."""
    spans, first, by_key = [], {}, {}
    for key, doc, text, start, data in sorted(strips, key=lambda s: s[1:4]):
        if data in first:
            spans.append((text, start, start + len(data)))
        else:
            first[data] = (doc, text, start)
            by_key.setdefault(key, []).append(data)
    # Strips that differ can share windows. So can a strip with itself, if the bytes that all its
    # windows have in common come again.
    seed = min(SEED_BYTES, length)
    strings = [data for group in by_key.values() for data in group
               if len(group) > 1 or data.find(data[length - seed:length], length - seed + 1) >= 0]
    if strings:
        strings.sort(key=first.__getitem__)
        which, offsets = RunLengthIndex(strings, length).repeated_windows()
        for k, offset in zip(which.tolist(), offsets.tolist()):
            _, text, start = first[strings[k]]
            spans.append((text, start + offset, start + offset + length))
    return spans


def _earlier_elsewhere(strips: DataFrame, length: int) -> DataFrame:
    """Index strips by whole keys, about INDEX_BYTES at a time."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows):
            spans = list(zip(*_search(rows, length))) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(spans[0], pa.int64()), pa.array(spans[1], pa.int32()),
                                               pa.array(spans[2], pa.int32())], ["text_id", "start", "end"])

        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= INDEX_BYTES and row[0] != last:
                    yield result(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[4]), row[0]
        if held:
            yield result(held)

    return (strips.select("key", "doc_id", "text_id", "start", "bytes").repartition("key").sortWithinPartitions("key")
            .mapInArrow(find, SPANS))


def _apply_spans(docs: DataFrame) -> DataFrame:
    """For (text_id, text, spans): the merged spans, and the hash of the bytes outside of them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, hashes = [], []
            for text, spans in zip(batch.column(1), batch.column(2).to_pylist()):
                data, runs = text.as_py().encode(), []
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], end)
                    else:
                        runs.append({"start": start, "end": end})
                kept, at = hashlib.sha256(), 0
                for run in runs:
                    kept.update(data[at:run["start"]])
                    at = run["end"]
                kept.update(data[at:])
                merged.append(runs)
                hashes.append(kept.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(merged, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                 pa.array(hashes, pa.string())], ["text_id", "removed", "kept_sha256"])

    return docs.select("text_id", "text", "spans").mapInArrow(
        cut, "text_id long, removed array<struct<start:int,end:int>>, kept_sha256 string")


def find_repeats(docs: DataFrame, length: int = 100, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The bytes of each document that repeat earlier ones: doc_id, n_bytes, removed, kept_sha256.

    A byte is removed if any string of `length` bytes over it also starts earlier: in a document with a
    smaller id, or in the same one further ahead. `removed` has the maximal spans (byte positions,
    end excluded), kept_sha256 the hash of the rest. Copies of a whole text are settled by its hash;
    of the others, only those that share a key with another strip are read again.

    Null texts count as empty, and texts shorter than `length` are never removed. Documents need whole
    numbers as ids; a null id counts as the smallest. Rows that repeat an id with the same text count
    as one document and get the same result; with another text, each text counts for itself.
    """
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    facts = stored(rows.select("doc_id", "text_id", F.octet_length("text").cast("long").alias("n_bytes"),
                               F.sha2("text", 256).alias("sha")), "text-facts")
    firsts = facts.groupBy("sha").agg(F.min("doc_id").alias("_first"), F.min("text_id").alias("text_id"))

    keys = _shared_keys(_all_strips(rows, length)).groupBy("text_id").agg(F.collect_set("key").alias("keys"))
    chosen = keys.join(firsts, "text_id").select(F.col("_first").alias("doc_id"), "text_id", "keys")
    touched = stored(rows.join(stored(chosen, "shared-keys"), ["doc_id", "text_id"]).dropDuplicates(["text_id"]), "touched-texts")
    strips = stored(_shared_strips(touched, length), "strips")
    spans = (strips.where(F.col("bytes").isNull()).select("text_id", "start", (F.col("start") + F.col("size")).alias("end"))
             .unionAll(_earlier_elsewhere(strips.where(F.col("bytes").isNotNull()), length)))
    by_text = spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    cut = _apply_spans(touched.join(by_text, "text_id")).withColumnRenamed("kept_sha256", "_kept")

    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end")))
    none = F.array().cast("array<struct<start:int,end:int>>")
    copy = (F.col("doc_id") != F.col("_first")) & (F.col("n_bytes") >= length)
    joined = facts.join(firsts.select("sha", "_first"), "sha").join(cut, "text_id", "left")
    return joined.select(
        F.when(F.col("doc_id") != F.lit(-(1 << 63)), F.col("doc_id")).alias("doc_id"), "n_bytes",
        F.when(copy, whole).otherwise(F.coalesce("removed", none)).alias("removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("_kept", "sha")).alias("kept_sha256"))
