"""Main text of web pages: a bidirectional LSTM labels every block of a page in its context.

A page becomes its sequence of text blocks. Each block is described by the tags it lies in, its
words (both hashed to a few numbers), its length and its share of link text. The network reads the
whole sequence both ways and decides for each block whether it belongs to the article.

It learns from pages that name their parts: text whose nearest telling ancestor is an article is
main text, text in a menu or a footer isn't. In training, each page is also shown with telling tags hidden,
and with all of them turned into plain divisions with names of no meaning; blocks of other kinds are put
between. So the network also judges by words, length and neighbours, where a page names nothing.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hearthbook.llm.words import find_words, text_bytes

#: Elements and class or id words that hold main text, and those that hold page furniture.
MAIN_PARTS = ("article", "main")
OTHER_PARTS = ("nav", "header", "footer", "aside", "form", "menu", "sidebar", "comments", "comment", "ad", "ads",
               "advert", "banner", "cookie", "notice", "promo", "related", "share", "newsletter", "breadcrumb")
SKIPPED = ("script", "style", "noscript", "template", "textarea", "svg", "title", "iframe", "select", "button")
INLINE = frozenset("a abbr b bdi bdo cite code data dfn em font i kbd mark q s samp small span strong sub sup time u var "
                   "wbr ins del label".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

PATH_SLOTS, WORD_SLOTS, HIDDEN = 48, 16, 16
INPUTS = PATH_SLOTS + WORD_SLOTS + 4

#: What follows a tag's name. A quote opens a value only after an equals sign; elsewhere it is a character like others.
ATTRIBUTES = r"(?>(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)"
#: An svg may close itself, as icons often do; then the text after it isn't skipped.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<svg\b" + ATTRIBUTES + r"(?<=/)>|<(?P<skip>" + "|".join(SKIPPED) + r")\b[^>]*>.*?(?:</(?P=skip)\s*>|\Z)"
                    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<rest>" + ATTRIBUTES + r")(?:>|\Z)|<[!?/][^>]*(?:>|\Z)",
                    re.DOTALL | re.IGNORECASE)
_named = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]
    link_share: float


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, white space reduced to single spaces, references decoded."""
    blocks, stack, parts = [], [], []
    linked = 0
    path: tuple[str, ...] = ()

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, path, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    at, links = 0, 0
    page = page or ""
    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) if links else 0
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = max(0, links - 1) if found["close"] else links + 1
            continue
        finish()
        if found["close"]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID:
            if stack and stack[-1][0] == tag and tag in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                stack.pop()
            names = [w.lower() for m in _named.finditer(found["rest"]) for w in re.split(r"[\s_-]+", m[1] or m[2] or m[3] or "") if w]
            stack.append((tag, *names))
        path = tuple(name for element in stack for name in element)
    parts.append(page[at:])
    finish()
    return blocks


def weak_label(path: tuple[str, ...]) -> float:
    """1 for main text, 0 for page furniture, by the innermost telling name; NaN if none tells."""
    for name in reversed(path):
        if name in OTHER_PARTS:
            return 0.0
        if name in MAIN_PARTS:
            return 1.0
    return float("nan")


@lru_cache(maxsize=100_000)
def _slot(name: str) -> int:
    value = 2166136261
    for byte in name.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return (value ^ value >> 15) % PATH_SLOTS


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row of INPUTS numbers for each block."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, block in enumerate(blocks):
        for name in block.path:
            out[row, _slot(name)] = 1
    words = find_words(*text_bytes(pa.array([b.text for b in blocks], pa.string())))
    owner = np.repeat(np.arange(len(blocks)), np.diff(words.bounds))
    slot = (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    counts = np.bincount(owner * WORD_SLOTS + slot, minlength=len(blocks) * WORD_SLOTS).reshape(-1, WORD_SLOTS)
    total = counts.sum(axis=1)
    out[:, PATH_SLOTS:PATH_SLOTS + WORD_SLOTS] = counts / np.maximum(total, 1)[:, None]
    out[:, -4] = np.log1p(total) / 5
    out[:, -3] = [b.link_share for b in blocks]
    out[:, -2] = [b.text[-1] in ".!?:;" for b in blocks]
    out[:, -1] = 1
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM direction over x (steps, pages, inputs): its outputs, and what the gradient needs."""
    steps, pages, _ = x.shape
    h, c = np.zeros((pages, HIDDEN), np.float32), np.zeros((pages, HIDDEN), np.float32)
    inputs = (x.reshape(-1, x.shape[2]) @ w).reshape(steps, pages, -1)
    out, memory = np.empty((steps, pages, HIDDEN), np.float32), []
    for t in range(steps):
        z = inputs[t] + h @ u
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
        before, last = c, h
        c = f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        out[t] = h
        memory.append((i, f, o, new, before, squashed, last))
    return out, memory


def _gradient(x: np.ndarray, u: np.ndarray, memory: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    dz_all, du = np.empty((*d_out.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    for t in range(len(memory) - 1, -1, -1):
        i, f, o, new, before, squashed, last = memory[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new ** 2)], axis=1)
        dz_all[t] = dz
        du += last.T @ dz
        dh, dc = dz @ u.T, dc * f
    return x.reshape(-1, x.shape[2]).T @ dz_all.reshape(-1, 4 * HIDDEN), du


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        weight = lambda rows, columns: (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)
        self.weights = [weight(INPUTS, 4 * HIDDEN), weight(HIDDEN, 4 * HIDDEN), weight(INPUTS, 4 * HIDDEN),
                        weight(HIDDEN, 4 * HIDDEN), weight(2 * HIDDEN + 1, 1)]

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side (steps, pages, inputs), and for each page the order that turns it round.
        Padding comes last either way, where it can't reach a real block."""
        steps = max(map(len, pages))
        x = np.zeros((steps, len(pages), INPUTS), np.float32)
        turn = np.tile(np.arange(steps)[:, None], (1, len(pages)))
        for k, page in enumerate(pages):
            x[:len(page), k] = page
            turn[:len(page), k] = np.arange(len(page))[::-1]
        return x, turn

    def _forward(self, pages: list[np.ndarray]):
        x, turn = self._padded(pages)
        across = np.arange(len(pages))
        back = x[turn, across]
        w1, u1, w2, u2, top = self.weights
        (ahead, m1), (behind, m2) = _run(x, w1, u1), _run(back, w2, u2)
        both = np.concatenate([ahead, behind[turn, across], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return _sigmoid(both @ top)[:, :, 0], (x, back, turn, across, m1, m2, both)

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The chance that each block is main text. Pages of like length run together, in bounded batches."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k in range(len(pages)) if len(pages[k])), key=lambda k: -len(pages[k]))
        while order:
            size = max(1, 20_000 // len(pages[order[0]]))
            now, order = order[:size], order[size:]
            scores, _ = self._forward([pages[k] for k in now])
            for column, k in enumerate(now):
                out[k] = scores[:len(pages[k]), column]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 30, rate: float = 0.01, seed: int = 0) -> None:
        """Adam on the logistic loss of the labelled blocks (NaN: not labelled)."""
        draw = np.random.default_rng(seed)
        m, v, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        batches = [order[k:k + 64] for k in range(0, len(order), 64)]
        for _ in range(rounds):
            for batch in draw.permutation(len(batches)):
                own = batches[batch]
                scores, (x, back, turn, across, m1, m2, both) = self._forward([pages[k] for k in own])
                wanted = np.full(scores.shape, np.nan)
                for column, k in enumerate(own):
                    wanted[:len(labels[k]), column] = labels[k]
                known = ~np.isnan(wanted)
                dz = np.where(known, scores - np.nan_to_num(wanted), 0)[:, :, None].astype(np.float32) / max(known.sum(), 1)
                w1, u1, w2, u2, top = self.weights
                d_both = dz @ top.T
                d_behind = d_both[:, :, HIDDEN:2 * HIDDEN][turn, across]
                gradients = [*_gradient(x, u1, m1, d_both[:, :, :HIDDEN]), *_gradient(back, u2, m2, d_behind),
                             both.reshape(-1, both.shape[2]).T @ dz.reshape(-1, 1)]
                step += 1
                for k, g in enumerate(gradients):
                    m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.99 * v[k] + 0.01 * g * g
                    self.weights[k] = self.weights[k] - rate * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.99 ** step)) + 1e-8)


def train_labeller(pages: DataFrame, max_pages: int = 300, max_blocks: int = 400, html_column: str = "html", seed: int = 0) -> BlockLabeller:
    """Train on the first max_blocks blocks of about max_pages pages, chosen by a hash of their text."""
    rows = pages.where(F.col(html_column).isNotNull()).select(F.col(html_column).alias("html"))
    share = min(1.0, max_pages / max(rows.count(), 1))
    picked = rows.where(F.xxhash64("html", F.lit(seed)) / F.lit(2.0 ** 64) + F.lit(0.5) < share).limit(2 * max_pages)
    draw = np.random.default_rng(seed)
    inputs, labels = [], []
    for (page,) in sorted(picked.collect()):
        blocks = page_blocks(page)[:max_blocks]
        if not blocks:
            continue
        for hidden, renamed in ((0.0, False), (0.7, False), (0.0, True)):
            sequence = []
            for block in blocks:
                if draw.random() < 0.1:
                    part = OTHER_PARTS[draw.integers(len(OTHER_PARTS))]
                    other = blocks[draw.integers(len(blocks))]
                    place = block.path[:draw.integers(len(block.path) + 1)]
                    sequence.append((Block(other.text, (*place, "div", part, "p"), other.link_share), 0.0))
                sequence.append((block, weak_label(block.path)))
            shown = [b if draw.random() >= hidden else b._replace(path=tuple(n for n in b.path if n not in MAIN_PARTS + OTHER_PARTS))
                     for b, _ in sequence]
            if renamed:
                names = {name: ("div", f"part{draw.integers(1_000_000)}") for name in MAIN_PARTS + OTHER_PARTS}
                shown = [b._replace(path=tuple(n for name in b.path for n in names.get(name, (name,)))) for b in shown]
            inputs.append(block_vectors(shown))
            labels.append(np.array([label for _, label in sequence]))
    model = BlockLabeller(seed)
    if inputs:
        model.fit(inputs, labels, seed=seed)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller, html_column: str = "html", threshold: float = 0.5) -> DataFrame:
    """All columns of `pages` and `main_text`: the blocks taken as main text, joined by single spaces.

    Null and empty pages, and pages without main text, get an empty text. Every page is read whole.
    """
    pages = pages.drop("main_text")
    shared = pages.sparkSession.sparkContext.broadcast(model)
    at = pages.columns.index(html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 256):
                batch = whole[first:first + 256]
                blocks = [page_blocks(page.as_py()) for page in batch.column(at)]
                ends = np.cumsum([len(b) for b in blocks])
                vectors = np.split(block_vectors([b for page in blocks for b in page]), ends[:-1])
                texts = [" ".join(b.text for b, score in zip(page, scores) if score >= threshold)
                         for page, scores in zip(blocks, shared.value.predict(vectors))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "main_text"])

    return pages.mapInArrow(extract, StructType([*pages.schema, StructField("main_text", StringType())]))
