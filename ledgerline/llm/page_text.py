"""Main text of web pages, by a conditional random field over page blocks.

A page is cut into leaf blocks: runs of text between block-level tags. Each
block has features of its ancestors (tags and the part names in their classes and
ids) and of its text (length, share of links, punctuation). Names on an element that
holds most of the page, such as ``has-sidebar`` on the body, count apart from those of the page's parts. A linear-chain
conditional random field weighs them together with the labels of neighbouring
blocks, and the Viterbi path says which blocks belong to the article.

The field is trained on pages that ``labelled_pages`` writes: layouts of the
usual page parts in random order, where the part a block was written for is its
label.

Defined results for odd input: a NULL, empty or cut-off page gives the article
blocks found in it, or an empty text; blocks of a page are never dropped for
their length; repeated rows each get a result; other columns do not matter.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ledgerline.llm.common import map_texts, read_table

# Attributes up to the end of the tag. A quote that is never closed ends with its tag, and a tag that is never closed
# ends where the next one starts.
_ATTRIBUTES = r"""(?:[^<>"']|"[^"<]*"|'[^'<]*')*>|[^<>]*>|(?:[^<>"']|"[^"]*"|'[^']*')*>|[^<>]*(?=<|\Z)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title)\b.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ENDS_PARAGRAPH = frozenset("p div ul ol li h1 h2 h3 h4 h5 h6 table section article aside footer header nav form blockquote pre".split())


# Page parts for training: elements (tag and class or id words) that hold article text, and those that don't.
ARTICLE_PARTS = ("article", "main", "div content", "div post", "div entry", "div story", "section article", "div body", "div text")
OTHER_PARTS = (
    "nav", "header", "footer", "aside", "form", "div menu", "div nav", "div navbar", "div breadcrumb", "div header",
    "div masthead", "div footer", "div copyright", "div sidebar", "div widget", "div related", "div ad", "div ads",
    "div advert", "div banner", "div promo", "div sponsored", "div cookie", "div consent", "div notice", "div alert",
    "div popup", "div newsletter", "div subscribe", "div share", "div social", "div login", "div search",
    "div comment", "div comments", "section comments", "div reply", "div discussion", "ul menu", "ul comments", "ol comment",
)
PART_WORDS = frozenset(word for part in ARTICLE_PARTS + OTHER_PARTS for word in part.split()[1:])
#: An element with more than this share of a page's text is its frame or its article, and no part beside it.
FRAME_SHARE = 0.75


class Elements:
    """The elements of a page, the open ones among them, and how much text each holds."""

    def __init__(self):
        self.parents, self.tags, self.words, self.sizes = [0], ["none"], [frozenset()], [0]
        self.open = [0]
        self.counts: Counter[str] = Counter()
        self.text = 0

    def start(self, tag: str, words: frozenset[str]) -> None:
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.words.append(words)
        self.sizes.append(-self.text)
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` and what is open inside it."""
        while self.counts[tag]:
            last = self.open.pop()
            self.counts[self.tags[last]] -= 1
            self.sizes[last] += self.text
            if self.tags[last] == tag:
                break

    def features(self) -> tuple[list[frozenset[str]], list[str]]:
        """For each element, the features of itself and all around it, and the block-level tag it stands in."""
        for last in self.open[1:]:
            self.sizes[last] += self.text
        around, leaves = [frozenset()], ["none"]
        for at in range(1, len(self.tags)):
            tag, parent = self.tags[at], self.parents[at]
            kind = "frame" if self.sizes[at] > FRAME_SHARE * self.text else "name"
            own = {f"{kind}:{word}" for word in self.words[at]}
            if tag not in ("html", "body"):
                own.add(f"in:{tag}")
            # Deep pages share their sets, so their size does not grow with the depth.
            around.append(around[parent] if own <= around[parent] else around[parent] | own)
            leaves.append(leaves[parent] if tag in INLINE else tag)
        return around, leaves


def page_blocks(page: str) -> list[tuple[str, frozenset[str]]]:
    """The blocks of a page in order: text with single spaces, and features."""
    elements = Elements()
    blocks: list[tuple[str, int, int]] = []
    pieces: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append((text, elements.open[-1], min(3, 4 * linked // len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        elements.text += len(text)
        if elements.counts["a"]:
            linked += len(text)

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if not tag:
            continue
        if tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            close_block()
        if m.group(2):
            elements.end(tag)
        elif tag not in EMPTY:
            if tag in ENDS_PARAGRAPH:
                elements.end("p")
            names = " ".join("".join(found) for found in NAMES.findall(m.group(4))).lower()
            elements.start(tag, PART_WORDS.intersection(re.split(r"[^a-z]+", names)) if names else frozenset())
    add(page[at:])
    close_block()

    around, leaves = elements.features()
    made = []
    for text, element, links in blocks:
        own = {f"leaf:{leaves[element]}", f"words:{min((text.count(' ') + 1).bit_length(), 6)}", f"stop:{text[-1] in '.!?…'}"}
        made.append((text, around[element] | own | {f"links:{links}", f"sign:{text[0] in '©®'}"}))
    return made


def labelled_pages(seed: int = 5, n: int = 600) -> list[tuple[str, list[bool]]]:
    """Made-up pages with one label per block: whether it belongs to the article."""
    draw = random.Random(seed)
    pages = []
    for _ in range(n):
        labels: list[bool] = []

        def text(words: int, label: bool) -> str:
            labels.append(label)
            return " ".join("w" * draw.randint(2, 9) for _ in range(words)) + draw.choice((".", ".", ".", "", "!"))

        def element(part: str, inner: str) -> str:
            tag, _, name = part.partition(" ")
            return f'<{tag} {draw.choice(("class", "id"))}="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

        def other() -> str:
            shape = draw.randrange(3)
            if shape == 0:
                inner = "".join(f'<li><a href="/">{text(draw.randint(1, 4), False)}</a></li>' for _ in range(draw.randint(2, 7)))
                return element(draw.choice(OTHER_PARTS), f"<ul>{inner}</ul>")
            if shape == 1:
                return element(draw.choice(OTHER_PARTS), text(draw.randint(2, 40), False))
            inner = "".join(f"<p>{text(draw.randint(2, 60), False)}</p>" for _ in range(draw.randint(1, 3)))
            return element(draw.choice(OTHER_PARTS), inner)

        def article() -> str:
            inner = f"<h1>{text(draw.randint(1, 12), True)}</h1>" if draw.random() < 0.8 else ""
            for _ in range(draw.randint(1, 8)):
                tag = draw.choice(("p", "p", "p", "p", "h2", "blockquote", "li", "pre", "td", "div"))
                inner += f"<{tag}>{text(draw.randint(1, 120), True)}</{tag}>"
                inner += other() if draw.random() < 0.1 else ""
            return element(draw.choice(ARTICLE_PARTS), inner)

        def frame(tag: str, inner: str) -> str:
            """An element around all of the page, whose class words name parts it does not consist of."""
            words = draw.sample(sorted(PART_WORDS), draw.choice((0, 0, 1, 2, 4)))
            return f'<{tag} class="{" ".join(f"has-{word}" for word in words)}">{inner}</{tag}>'

        page = "".join(other() for _ in range(draw.randint(0, 4))) + article()
        page += "".join(other() for _ in range(draw.randint(0, 4)))
        pages.append((frame("html", frame("body", frame("div", page) if draw.random() < 0.3 else page)), labels))
    return pages


class BlockField:
    """A linear-chain conditional random field with two labels, other and article."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.weights = np.zeros((1, 2))
        self.moves = np.zeros((2, 2))

    def _emissions(self, features: frozenset[str]) -> np.ndarray:
        known = [self.places[f] for f in features if f in self.places]
        return self.weights[[0, *known]].sum(axis=0)

    def fit(self, pages: list[tuple[str, list[bool]]], steps: int = 150, rate: float = 0.5, decay: float = 1e-3) -> BlockField:
        """Gradient ascent on the likelihood of the labels, all pages at once."""
        sequences = [([features for _, features in page_blocks(page)], labels) for page, labels in pages]
        for name in sorted({f for blocks, _ in sequences for features in blocks for f in features}):
            self.places[name] = len(self.places) + 1
        n, length = len(sequences), max(len(labels) for _, labels in sequences)
        inputs = np.zeros((n, length, len(self.places) + 1), np.float32)
        truth, real = np.zeros((n, length, 2)), np.zeros((n, length), bool)
        for i, (blocks, labels) in enumerate(sequences):
            for t, (features, label) in enumerate(zip(blocks, labels, strict=True)):
                inputs[i, t, [0, *(self.places[f] for f in features)]] = 1
                truth[i, t, int(label)], real[i, t] = 1, True
        flat = inputs.reshape(n * length, -1)
        self.weights = np.zeros((flat.shape[1], 2))
        speeds = [np.full(self.weights.shape, 1e-8), np.full((2, 2), 1e-8)]
        pairs = real[:, 1:, None, None]
        for _ in range(steps):
            scores = (flat @ self.weights).reshape(n, length, 2) * real[:, :, None]
            moves = np.where(pairs, self.moves, 0.0)
            ahead, back = scores.copy(), np.zeros_like(scores)
            for t in range(1, length):
                ahead[:, t] += np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves[:, t - 1], axis=1)
            for t in range(length - 2, -1, -1):
                back[:, t] = np.logaddexp.reduce(moves[:, t] + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(ahead + back - total)
            joint = np.exp(ahead[:, :-1, :, None] + moves + (scores + back)[:, 1:, None, :] - total[..., None]) * pairs
            slopes = [
                flat.T @ ((truth - chance) * real[:, :, None]).reshape(-1, 2) / n - decay * self.weights,
                (truth[:, :-1, :, None] * truth[:, 1:, None, :] - joint).sum(axis=(0, 1)) / n - decay * self.moves,
            ]
            for target, slope, speed in zip((self.weights, self.moves), slopes, speeds):
                speed += slope**2
                target += rate * slope / np.sqrt(speed)
        return self

    def decode(self, blocks: list[frozenset[str]]) -> list[bool]:
        """The most likely labels of a page's blocks (Viterbi)."""
        (stay, enter), (leave, go_on) = self.moves.tolist()
        steps: list[tuple[bool, bool]] = []
        other = article = 0.0
        for t, features in enumerate(blocks):
            plus_other, plus_article = self._emissions(features).tolist()
            if t:
                from_article = (article + leave > other + stay, article + go_on > other + enter)
                steps.append(from_article)
                other, article = max(article + leave, other + stay), max(article + go_on, other + enter)
            other, article = other + plus_other, article + plus_article
        path = [article > other]
        for from_article in reversed(steps):
            path.append(from_article[path[-1]])
        return path[::-1]


def main_text(page: str, field: BlockField) -> str:
    """The article blocks of a page, one per line."""
    blocks = page_blocks(page)
    if not blocks:
        return ""
    labels = field.decode([features for _, features in blocks])
    return "\n".join(text for (text, _), label in zip(blocks, labels) if label)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (with ``html``)."""
    field = BlockField().fit(labelled_pages())

    def make() -> Callable[[str], tuple]:
        def extract(page: str) -> tuple:
            text = main_text(page, field)
            return text, len(text)

        return extract

    return map_texts(pages.select("page_id", "url", "html"), make, "text string, n_chars long", ["page_id", "url"])


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_pages(read_table(spark, root, "pages"))
