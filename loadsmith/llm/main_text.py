"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks.  A bidirectional LSTM reads for each block
a vector of the tags around it and of its hashed words, and decides with the
whole page in view whether the block belongs to the article.  The network is
small, written in numpy and trained on made-up page layouts whose parts are
known; it then labels all blocks of all pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hashing import WordHasher
from .html_blocks import Block, blocks

PATH, WORDS, EXTRA, HIDDEN = 96, 32, 5, 16
WIDTH = PATH + WORDS + EXTRA
NAME = re.compile(r"[a-z]+")


def features(page: list[Block], hasher: WordHasher, slots: dict[tuple[str, ...], list[int]]) -> np.ndarray:
    """One row per block: hashed names of the path, hashed words, length, links and place."""
    n = len(page)
    out = np.zeros((n, WIDTH), np.float32)
    for k, block in enumerate(page):
        if block.path not in slots:
            if len(slots) > 50_000:
                slots.clear()
            slots[block.path] = [zlib.crc32(w.encode()) % PATH for name in block.path for w in NAME.findall(name.lower())]
        out[k, slots[block.path]] = 1
    texts = [b.text for b in page]
    data = "\n".join(texts).encode("utf-8", "surrogatepass")
    words = hasher(data)
    counts = np.array([len(t.encode("utf-8", "surrogatepass").split()) for t in texts])
    place = np.repeat(np.arange(n), counts) * WORDS + (words >> np.uint64(59)).astype(np.int64)
    out[:, PATH:PATH + WORDS] = np.bincount(place, minlength=n * WORDS).reshape(n, WORDS) / np.sqrt(np.maximum(counts, 1))[:, None] / 4
    size = np.array([len(t) for t in texts], float)
    out[:, PATH + WORDS:] = np.stack([np.log1p(size) / 6, np.minimum([b.linked for b in page] / size, 1), np.arange(n) / n,
                                      np.array([t[-1] in ".!?" for t in texts]), np.ones(n)], axis=1)
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A forward and a backward LSTM and a logistic output over both."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda a, b: (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)
        self.weights = {f"{kind}{d}": draw(n, 4 * HIDDEN) for d in "fb" for kind, n in (("x", WIDTH), ("h", HIDDEN))}
        self.weights |= {"out": draw(2 * HIDDEN, 1), "bias": np.zeros((1, 1), np.float32)}

    def _run(self, x: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """Hidden states of pages (time, page, width); padding has all-zero input and resets the state."""
        steps, pages = x.shape[:2]
        given, h, c = x @ self.weights["x" + way], *np.zeros((2, pages, HIDDEN), np.float32)
        there = x[:, :, -1:]
        states, tape = np.empty((steps, pages, HIDDEN), np.float32), []
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            gates = given[t] + h @ self.weights["h" + way]
            i, f, o = np.split(sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
            g, before = np.tanh(gates[:, 3 * HIDDEN:]), (h, c)
            c = (f * c + i * g) * there[t]
            h = o * np.tanh(c) * there[t]
            states[t] = h
            if keep:
                tape.append((t, i, f, o, g, c, *before))
        return states, tape

    def __call__(self, x: np.ndarray) -> np.ndarray:
        """Probability that each block is part of the article, by time and page."""
        both = np.concatenate([self._run(x, "f", False)[0], self._run(x, "b", False)[0]], axis=2)
        return sigmoid(both @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def gradients(self, x: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        runs = {way: self._run(x, way, True) for way in "fb"}
        both = np.concatenate([runs["f"][0], runs["b"][0]], axis=2)
        there = x[:, :, -1:]
        error = (sigmoid(both @ self.weights["out"] + self.weights["bias"]) - labels[:, :, None]) * there / there.sum()
        out = {"out": both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, 1), "bias": error.sum().reshape(1, 1)}
        back = error @ self.weights["out"].T
        for k, way in enumerate("fb"):
            to_state = back[:, :, k * HIDDEN:(k + 1) * HIDDEN]
            dh, dc = np.zeros((2, x.shape[1], HIDDEN), np.float32)
            gx, gh = np.zeros_like(self.weights["x" + way]), np.zeros_like(self.weights["h" + way])
            for t, i, f, o, g, c, h_before, c_before in reversed(runs[way][1]):
                dh = (dh + to_state[t]) * there[t]
                tc = np.tanh(c)
                dc = (dc + dh * o * (1 - tc * tc)) * there[t]
                gates = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - g * g)], axis=1)
                gx += x[t].T @ gates
                gh += h_before.T @ gates
                dh, dc = gates @ self.weights["h" + way].T, dc * f
            out |= {"x" + way: gx, "h" + way: gh}
        return out


def padded(pages: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    for k, page in enumerate(pages):
        out[:len(page), k] = page
    return out


# Names that sites give to the parts of their pages; the layouts below are made up from them.
ARTICLE = ["<article>", "<main>", '<div class="content">', '<div id="main-content">', '<div class="post entry">', '<section class="story body">', '<div class="article text">', '<div role="main">']
BESIDE = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="navbar nav">', '<div id="navigation">', '<div class="breadcrumb">'],
    "header": ["<header>", '<div id="header" class="site">', '<div class="masthead banner">', '<div class="top bar">'],
    "side": ["<aside>", '<div class="sidebar">', '<div class="related links">', '<div id="widget" class="popular">'],
    "notice": ['<div class="cookie notice">', '<div id="consent" class="banner">', '<div class="alert message">', '<div class="newsletter subscribe popup">'],
    "advert": ['<div class="ad">', '<div class="ads advert">', '<div id="sponsored" class="promo">', '<div class="advertisement">'],
    "form": ["<form>", '<form class="search">', '<form class="login signup">'],
    "comments": ['<div id="comments">', '<section class="comments replies">', '<div class="comment thread">', '<ol class="commentlist discussion">'],
    "footer": ["<footer>", '<div id="footer">', '<div class="copyright legal">', '<div class="bottom site info">'],
}


def made_up_page(rng: random.Random) -> tuple[str, list[bool]]:
    """A page of invented words in an invented layout, and which of its blocks belong to the article."""
    syllables = ["an", "the", "tion", "er", "ou", "la", "de", "sch", "ung", "re", "con", "os", "ei", "que", "st"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 3)))
    words = lambda a, b: " ".join(word() for _ in range(rng.randint(a, b)))
    html, labels = [f"<html><head><title>{words(2, 6)}</title></head><body>"], []

    def part(opening: str, inner: list[str], label: bool) -> None:
        html.append(opening + "".join(inner) + f"</{NAME.search(opening)[0]}>")
        labels.extend([label] * len(inner))

    def beside(kind: str) -> None:
        opening = rng.choice(BESIDE[kind])
        if kind in ("menu", "side") and rng.random() < 0.7:
            inner = [f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(rng.randint(2, 9))]
        elif kind in ("comments", "side", "notice") or rng.random() < 0.3:
            inner = [f"<p>{words(3, 50).capitalize()}.</p>" for _ in range(rng.randint(1, 5))]
        else:
            inner = [f"<div>{words(1, 16).capitalize()}{rng.choice(['', '.'])}</div>" for _ in range(rng.randint(1, 3))]
        if rng.random() < 0.5 and len(inner) == 1:
            inner = [re.sub("</?(?:div|p|li)>", "", inner[0])]
        part(opening, inner, False)

    for kind in ("notice", "header", "menu", "form", "advert", "side"):
        if rng.random() < 0.45:
            beside(kind)
    opening = rng.choice(ARTICLE)
    html.append(opening)
    for k in range(rng.choice([1, 2, 4, 8, 16])):
        if k == 0 and rng.random() < 0.8 or rng.random() < 0.1:
            html.append(f"<h{1 if k == 0 else 2}>{words(1, 10).capitalize()}</h{1 if k == 0 else 2}>")
            labels.append(True)
        tag = rng.choice(["p", "p", "p", "p", "li", "blockquote", "div", "pre", "td"])
        html.append(f"<{tag}>{words(1, rng.choice([3, 20, 90])).capitalize()}.</{tag}>")
        labels.append(True)
        if rng.random() < 0.08:
            beside(rng.choice(["advert", "side", "form", "notice"]))
    html.append(f"</{NAME.search(opening)[0]}>")
    for kind in ("side", "comments", "form", "advert", "menu", "footer"):
        if rng.random() < 0.45:
            beside(kind)
    return "".join(html) + "</body></html>", labels


def train(pages: int = 1600, passes: int = 8, seed: int = 11) -> Labeller:
    """A labeller trained on made-up pages, the same one for the same arguments."""
    rng, hasher, slots = random.Random(seed), WordHasher(), {}
    data = []
    for html, labels in (made_up_page(rng) for _ in range(pages)):
        data.append((features(blocks(html), hasher, slots), np.array(labels, np.float32)))
    model = Labeller()
    first, second = ({k: np.zeros_like(w) for k, w in model.weights.items()} for _ in range(2))  # means of the gradients and their squares
    step = 0
    for _ in range(passes):
        rng.shuffle(data)
        for at in range(0, pages, 32):
            part = data[at:at + 32]
            x, step = padded([f for f, _ in part]), step + 1
            labels = np.zeros(x.shape[:2], np.float32)
            for k, (_, own) in enumerate(part):
                labels[:len(own), k] = own
            for name, g in model.gradients(x, labels).items():
                first[name] = 0.9 * first[name] + 0.1 * g
                second[name] = 0.99 * second[name] + 0.01 * g * g
                model.weights[name] -= (0.01 * first[name] / (1 - 0.9 ** step) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def label_pages(model: Labeller, pages: list[list[Block]], hasher: WordHasher, slots: dict) -> Iterator[np.ndarray]:
    """For every page, which of its blocks belong to the article; pages of like length are read side by side."""
    order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
    out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    while order:
        size = max(1, min(len(order), 64, 20_000 // len(pages[order[-1]])))
        group, order = order[-size:], order[:-size]
        chances = model(padded([features(pages[k], hasher, slots) for k in group]))
        for column, k in enumerate(group):
            out[k] = chances[:len(pages[k]), column] >= 0.5
    return iter(out)


def extract(pages: DataFrame, model: Labeller, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id column, ``text`` and ``n_chars`` of every page.

    ``text`` joins the article's blocks in page order by one space; it is empty
    for NULL or empty pages and for pages without an article.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model.weights)  # a fixed size
    kind = pages.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labeller, hasher, slots = Labeller(), WordHasher(), {}
        labeller.weights = sent.value
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                found = [blocks(h.as_py() or "") for h in part.column("html")]
                texts = [" ".join(b.text for b, own in zip(page, mine) if own) for page, mine in zip(found, label_pages(labeller, found, hasher, slots))]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["id", "text", "n_chars"])

    return (pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html"))
            .mapInArrow(run, f"id {kind}, text string, n_chars bigint").withColumnRenamed("id", id_col))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of a folder."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    # The address travels with the id, so that nothing has to be joined afterwards.
    keyed = pages.select(F.struct("page_id", "url").alias("page"), "html")
    return extract(keyed, train(), "page").select("page.page_id", "page.url", "text", "n_chars")
