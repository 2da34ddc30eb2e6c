"""Similarity join of documents by the Jaccard similarity of their word n-grams.

The join is exact and works on a token-group matrix (Li et al., 2021). Near-alike documents are put
into groups; the matrix has, for each group, the union of its members' tokens; a document's overlap
with that union bounds its overlap with every member, and only groups that reach the bound
are opened and compared member by member.

Single n-grams would make a matrix as large as the corpus, and common phrases would tie unrelated
documents together. So the matrix's tokens are blocks of n-grams: hashes are divided into ranges,
and a token stands for all of a document's n-grams in one range. Sets of a and b n-grams that are p %
similar differ in at most d = (100 - p)(a + b) / (100 + p) n-grams. Of any d + 1 + extra blocks,
1 + extra must therefore be equal in both, and documents with less in common with a whole group
have no link there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthbook.llm.tables import stored, without
from hearthbook.llm.words import find_words, hash_ids, mix, pieces, window_hashes
from hearthbook.operators.components import connected_components

SKETCH_LONGS = 8
SMALLEST_TOP = 16
#: A filter of text hashes has BITS_PER_HASH bits for each, in pages of PAGE_BITS (what `bitmap_construct_agg` makes), MOST_PAGES at most.
BITS_PER_HASH, PAGE_BITS, MOST_PAGES = 16, 32768, 4096


def ngram_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each document's word n-grams; a text with fewer words counts as one."""
    for piece in pieces(column):
        words = find_words(piece.data, piece.offsets)
        grams = window_hashes(words.hashes, width)
        for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
            n = end - begin
            yield np.unique(grams[begin:end - width + 1] if n >= width else window_hashes(words.hashes[begin:end], n) if n else grams[:0])


def scramble(grams: np.ndarray) -> np.ndarray:
    return mix(grams + np.uint64(0x632BE59BD9B4E019))


def set_hash(mixed: np.ndarray) -> np.uint64:
    """One hash for a whole set, from its scrambled n-grams."""
    return mix(mixed.sum(dtype=np.uint64, keepdims=True))[0]


def most_different(a: int, b: int, percent: int) -> int:
    """The most n-grams that only one of two sets of a and b can have, if they are `percent` similar."""
    return (100 - percent) * (a + b) // (100 + percent)


def block_tokens(grams: np.ndarray, mixed: np.ndarray, percent: int) -> tuple[list[np.ndarray], int]:
    """A set's matrix tokens, and how many of them it must share with a group to have a link there.

    Sets are divided by size, with a number of blocks for each division; a set that can be similar to
    larger ones of the next division has tokens for that too. A set with too few filled blocks, which
    happens by chance to very small ones, gets a token that all of these share.
    """
    n = len(grams)
    tokens, need = [], n
    top = SMALLEST_TOP
    while top < n:
        top *= 2
    partner = n * 100 // percent
    for top in (top, 2 * top) if partner > top else (top,):
        differ = most_different(n, min(top, partner), percent)
        if not differ:
            continue
        most = most_different(top, top, percent)
        extra = 1 + most // 16
        blocks = np.uint64(most + 4 + 2 * extra)
        block = ((grams >> np.uint64(32)) * blocks) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
        sums = np.add.reduceat(mixed, starts)
        own = mix(sums + block[starts] * np.uint64(0xA24BAED4963EE407) + np.uint64(top))[:differ + 1 + extra]
        need = min(need, 1 + extra)
        if len(own) < differ + 1 + extra:
            own, need = np.append(own, mix(np.array([top], np.uint64))), 1
        tokens.append(own)
    return tokens, need


def describe_sets(docs: DataFrame, width: int, percent: int, text: str, doc_id: str) -> DataFrame:
    """For each document: a hash of its text, its set's size and hash, a 512-bit parity sketch, and its matrix tokens."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches, tokens, ends, needs = [], [], [], [], [0], []
            for grams in ngram_sets(batch.column(1), width):
                mixed = scramble(grams)
                sizes.append(len(grams))
                ids.append(set_hash(mixed))
                odd = np.bincount((mixed >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)))
                own, need = block_tokens(grams, mixed, percent) if len(grams) else ([], 0)
                tokens += own
                ends.append(ends[-1] + sum(map(len, own)))
                needs.append(need)
            flat = lambda arrays, kind: np.concatenate(arrays) if arrays else np.zeros(0, kind)
            sizes = np.array(sizes, np.int64)
            ids = hash_ids(np.array(ids, np.uint64))
            whole = np.arange(len(sizes) + 1, dtype=np.int32) * SKETCH_LONGS
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.array(np.array(needs, np.int32)),
                pa.ListArray.from_arrays(pa.array(whole), pa.array(flat(sketches, np.uint8).view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.array(ends, np.int32)), pa.array(hash_ids(flat(tokens, np.uint64)))),
            ], ["doc_id", "text_hash", "n_shingles", "set_id", "need", "sketch", "tokens"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(describe, f"doc_id {kind}, text_hash long, n_shingles long, set_id long, need int, "
                                     "sketch array<long>, tokens array<long>")


def may_be_similar(percent: int) -> Column:
    """Whether sizes and parity sketches of sides a and b allow a link: sketches differ in no more bits
    than sets in n-grams."""
    a, b = F.col("a.n_shingles"), F.col("b.n_shingles")
    bits = sum((F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (bits * (100 + percent) <= (a + b) * (100 - percent))


def parity_bits(mixed: np.ndarray) -> np.ndarray:
    """A parity sketch that grows with the set: four to eight bits for each n-gram, in a power of two of words."""
    words = np.zeros(max(1, (1 << max(len(mixed) - 1, 0).bit_length()) // 16), np.uint64)
    place = mixed & np.uint64(64 * len(words) - 1)
    np.bitwise_xor.at(words, (place >> np.uint64(6)).astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return words


def odd_bits(a: str, b: str) -> Column:
    """In how many bits two parity sketches differ; one of twice the other's length is folded first."""
    length = F.least(F.size(a), F.size(b))
    xor = lambda x, y: x.bitwiseXOR(y)
    folded = lambda s: F.when(F.size(s) > length, F.zip_with(F.slice(s, F.lit(1), length), F.slice(s, length + 1, length), xor)).otherwise(F.col(s))
    return F.aggregate(F.zip_with(folded(a), folded(b), xor), F.lit(0), lambda n, word: n + F.bit_count(word))


def compare(pairs: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The pairs (a_id, b_id) of sets that are `percent` similar, by their n-grams.

    The short sketches that chose the pairs say little about sets of a thousand n-grams or more. Sketches
    in proportion to the sets leave out nearly all pairs without a link, before n-grams are sent.
    """
    side = lambda name, column: grams.select(F.col("set_id").alias(f"{name}_id"), F.col(column).alias(f"{name}_{column}"),
                                             F.col("n_grams").alias(f"{name}_n"))
    size = F.col("a_n") + F.col("b_n")
    pairs = (pairs.join(side("a", "parity"), "a_id").join(side("b", "parity"), "b_id")
             .where(odd_bits("a_parity", "b_parity") * (100 + percent) <= size * (100 - percent)).select("a_id", "b_id"))
    both = pairs.join(side("a", "grams"), "a_id").join(side("b", "grams"), "b_id")
    common = F.size(F.array_intersect("a_grams", "b_grams"))
    union = F.size("a_grams") + F.size("b_grams") - common
    return both.where(common * 100 >= union * percent).select("a_id", "b_id")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                      doc_id: str = "doc_id") -> DataFrame:
    """Each document's class of near-alike ones: doc_id, n_shingles, component_id.

    Documents are linked if their sets of `width`-word n-grams (white space parts words, A-Z without
    case) have at least `percent` % of their union in common. component_id is the smallest doc_id that
    can be reached over links. Texts with fewer words count as one n-gram; null texts and texts
    without words have size 0 and no link, not even to each other. Rows that repeat a doc_id are taken
    as documents of their own with that id.

    Copies are joined through the hash of their set, never in pairs. In a group, documents are first
    compared with leaders; two that are tied together by these need no comparison of their own, which
    keeps a huge group of near copies from being compared pair by pair. Hashes have 64 bits: that two
    unlike sets pass for equal is possible, at odds of about 1 to 10^19 a pair.
    """
    sets = stored(describe_sets(docs, width, percent, text, doc_id), "ngram-sets")
    # One shuffle brings the holders of each token together. Of equal sets the last row stays, and tokens
    # that only one set has go.
    holders = Window.partitionBy("token").orderBy("set_id")
    held = stored(sets.select("set_id", F.explode("tokens").alias("token"))
                  .withColumn("leader", F.first("set_id").over(holders)).withColumn("_next", F.lead("set_id").over(holders))
                  .where(F.col("_next").isNull() & (F.col("set_id") != F.col("leader")) | (F.col("_next") != F.col("set_id")))
                  .drop("_next"), "shared-tokens")

    # The groups, and the matrix of the tokens that each group's members have.
    members = held.groupBy("set_id").agg(F.min("leader").alias("group"))
    facts = (sets.join(members, "set_id").groupBy("set_id", "group")
             .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "need", "sketch")).alias("_first"))
             .select("set_id", "group", "_first.*"))
    members = stored(facts, "groups")
    matrix = held.select("set_id", "token").join(members.select("set_id", "group"), "set_id").select("token", "group").distinct()
    overlap = (held.select("set_id", "token").join(matrix, "token").groupBy("set_id", "group")
               .agg(F.count(F.lit(1)).alias("overlap")))
    opened = stored(overlap.withColumnRenamed("group", "_group").join(members.drop("group"), "set_id")
                    .where(F.col("overlap") >= F.col("need")).withColumnRenamed("_group", "group"), "opened-groups")

    # Texts of the documents that take part are read once more for their n-grams.
    # A document without an id is found by its text's hash. Ids and hashes are stored sorted and alone, so
    # that they stay small enough to broadcast for longer.
    chosen = stored(opened.select(F.col("doc_id").alias("_chosen_id"), F.col("text_hash").alias("_chosen_hash")).distinct()
                    .sortWithinPartitions("_chosen_id"), "compared")
    grams = stored(_ngrams_of(docs, chosen, width, text, doc_id), "ngrams")

    near = _links_to_leaders(opened, members, grams, percent)
    parts = stored(connected_components(near), "near-leaders").withColumnRenamed("node", "set_id")
    a = opened.join(parts, "set_id", "left").alias("a")
    b = members.join(parts, "set_id", "left").alias("b")
    apart = F.coalesce("a.component", "a.set_id") != F.coalesce("b.component", "b.set_id")
    rest = a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.set_id") < F.col("b.set_id")) & apart & may_be_similar(percent))
    links = compare(rest.select(F.col("a.set_id").alias("a_id"), F.col("b.set_id").alias("b_id")).distinct(), grams, percent)

    # What is linked to leaders already counts as one node.
    ends = parts.select("set_id", "component")
    links = (links.join(ends.toDF("a_id", "src"), "a_id", "left").join(ends.toDF("b_id", "dst"), "b_id", "left")
             .select(F.coalesce("src", "a_id").alias("src"), F.coalesce("dst", "b_id").alias("dst"))
             .unionAll(parts.select(F.col("set_id"), F.col("component"))))
    found = connected_components(links).withColumnRenamed("node", "set_id")
    classes = (sets.where(F.col("set_id").isNotNull()).groupBy("set_id")
               .agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
               .join(found, "set_id", "left").where(F.col("component").isNotNull() | (F.col("_copies") > 1))
               .withColumn("component", F.coalesce("component", "set_id")))
    smallest = classes.groupBy("component").agg(F.min("_first").alias("_smallest"))
    named = classes.select("set_id", "component").join(smallest, "component").select("set_id", "_smallest")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("_smallest", "doc_id").alias("component_id"))


def _links_to_leaders(opened: DataFrame, members: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) of documents to leaders of the groups they opened.

    Of a group of n members about the square root of n are leaders, chosen by hash. In a huge group of near
    copies they tie nearly all documents together; the caller compares only what is still apart.
    """
    sizes = members.groupBy("group").agg(F.count(F.lit(1)).alias("_size"))
    leaders = members.join(sizes, "group").where(F.pmod(F.xxhash64("set_id"), F.ceil(F.sqrt("_size"))) == 0)
    pairs = opened.alias("a").join(leaders.alias("b"), (F.col("a.group") == F.col("b.group"))
                                   & (F.col("a.set_id") != F.col("b.set_id")) & may_be_similar(percent))
    links = compare(pairs.select(F.col("a.set_id").alias("a_id"), F.col("b.set_id").alias("b_id")), grams, percent)
    return links.select(F.col("a_id").alias("src"), F.col("b_id").alias("dst"))


def may_be_among(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """The rows whose hash in `column` is in the only column of `hashes`, and a few others.

    One bit stands for a hash, so the filter is sent to all tasks where the hashes themselves would be too many, and
    the join that follows shuffles few rows in vain. Past MOST_PAGES it only lets more of them through.
    """
    pages = min(hashes.count() * BITS_PER_HASH // PAGE_BITS + 1, MOST_PAGES)
    place = lambda name: F.pmod(F.col(name), F.lit(pages * PAGE_BITS))
    page, bit = lambda name: F.floor(place(name) / PAGE_BITS).cast("int"), lambda name: (place(name) % PAGE_BITS).cast("int")
    own = hashes.columns[0]
    bits = hashes.groupBy(page(own).alias("_page")).agg(F.bitmap_construct_agg(bit(own)).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.shiftright(bit(column), 3) + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.join(F.broadcast(bits), page(column) == F.col("_page"))
            .where(F.getbit(byte, bit(column) % 8) == 1).select(*rows.columns))


def _ngrams_of(docs: DataFrame, chosen: DataFrame, width: int, text: str, doc_id: str) -> DataFrame:
    """The n-gram hashes of the sets of chosen documents, with their number and a parity sketch."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = list(ngram_sets(batch.column(1), width))
            ends = np.concatenate([[0], np.cumsum([len(g) for g in grams])]).astype(np.int32)
            flat = np.concatenate(grams) if grams else np.zeros(0, np.uint64)
            mixed = [scramble(g) for g in grams]
            ids = hash_ids(np.array([set_hash(m) for m in mixed], np.uint64))
            parity = [parity_bits(m) for m in mixed]
            words = np.concatenate([[0], np.cumsum([len(p) for p in parity])]).astype(np.int32)
            bits = np.concatenate(parity) if parity else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(words), pa.array(bits.view(np.int64))),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(hash_ids(flat)))], ["set_id", "n_grams", "parity", "grams"])

    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("_hash"))
    rows = may_be_among(rows, "_hash", chosen.select("_chosen_hash")).join(
        chosen, F.col("_id").eqNullSafe(F.col("_chosen_id")) & (F.col("_hash") == F.col("_chosen_hash"))).select("_id", "text")
    return rows.mapInArrow(collect, "set_id long, n_grams long, parity array<long>, grams array<long>").dropDuplicates(["set_id"])


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, text: str = "text",
                         doc_id: str = "doc_id") -> DataFrame:
    """The documents without all but the smallest doc_id of each class of near-alike ones."""
    others = similar_documents(docs, width, percent, text, doc_id).where(F.col("component_id") != F.col("doc_id"))
    return without(docs, others, doc_id)
