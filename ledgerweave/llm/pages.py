"""The main text of web pages, by a linear-chain conditional random field over text blocks.

A page is a chain of leaf blocks (runs of text between block-level tags). The field weighs, for
each block, its ancestors' tags and class words and a few traits of its text, and how labels
follow one another. Weights are learnt from labelled pages; Viterbi's algorithm finds the
likeliest labels, and the blocks labelled as main text are the result.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.frames import map_batches
from ledgerweave.llm.layouts import labelled_pages

# Elements that begin and end a block, those whose content is no text, and those without content.
BLOCK = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt
fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option
p pre search section select summary table tbody td tfoot th thead title tr ul""".split())
SILENT = frozenset("head script style template noscript svg math iframe object textarea select title".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag ends an open element of the same group, as HTML lets authors leave out end tags.
ENDED_BY = {tag: group for group in (("li",), ("dt", "dd"), ("option",), ("p",)) for tag in group}
# Parts of a table end all open ones of these that the same table holds.
ENDED_IN_TABLE = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"),
                  **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr", "td", "th"))}
ENDS_P = BLOCK - {"td", "th", "tr", "tbody", "thead", "tfoot", "li", "dd", "dt", "option", "caption", "html", "body", "head"}

TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style|textarea|title|template|iframe)(?=[\s/>])(?:(?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>.*?(?:</\1\s*>|\Z)
  | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>
  | <[!?/][^>]*>
  | [^<]+ | <""", re.X | re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s"'=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
FOREIGN = ("svg", "math")  # elements that may end with their start tag, as may those inside them
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


def hidden(attributes: str) -> bool:
    """Whether an element is not shown, by the names of its attributes or its own style."""
    return any(name.lower() == "hidden" or name.lower() == "style" and NOT_SHOWN.search(value) is not None
               for name, value in ATTRIBUTE.findall(attributes))


@dataclass
class Block:
    text: str
    above: frozenset[str]
    linked: int  # letters inside links


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order, white space inside each turned into one blank."""
    found: list[Block] = []
    stack: list[tuple[str, frozenset[str], bool]] = [("", frozenset(), False)]
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements in the stack, by tag
    outer = [0]  # places of the open block-level elements
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                found.append(Block(text, stack[-1][1], linked))
            parts.clear()
        linked = 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()
        while outer[-1] >= depth:
            outer.pop()

    for m in TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            piece = m[0]
            if piece[0] != "<" or piece == "<":
                if not stack[-1][2]:
                    parts.append(piece)
                    if places["a"]:
                        linked += len(piece)
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag in BLOCK:
            close()
        if m[2]:
            # An inline end tag does not reach across blocks.
            if places[tag] and (tag in BLOCK or places[tag][-1] > outer[-1]):
                leave(places[tag][-1])
            continue
        attributes = m[4]
        foreign = [places[t][0] for t in FOREIGN if places[t]]
        if tag in VOID or attributes.endswith("/") and (foreign or tag in FOREIGN):
            continue
        if foreign and tag in BLOCK and not places["foreignobject"]:
            leave(min(foreign))  # a drawing that was never ended
        ended = ENDED_BY.get(tag, ()) or (("p",) if tag in ENDS_P else ())
        if tag in ENDS_P:
            ended = (*ended, "p")
        if stack[outer[-1]][0] in ended:
            leave(outer[-1])
        if tag in ENDED_IN_TABLE:
            table = places["table"][-1] if places["table"] else 0
            leave(min((places[t][bisect(places[t], table)] for t in ENDED_IN_TABLE[tag] if places[t] and places[t][-1] > table),
                      default=len(stack)))
        _, above, silent = stack[-1]
        if tag in BLOCK:
            words = {w.lower() for names in NAMES.findall(attributes) for w in WORD.findall("".join(names))} if attributes else ()
            above = above | {f"<{tag}>", *(f".{w}" for w in words)}
            outer.append(len(stack))
        places[tag].append(len(stack))
        stack.append((tag, above, silent or tag in SILENT or bool(attributes and hidden(attributes))))
    close()
    return found


def traits(page: list[Block]) -> list[set[str]]:
    """The features of each block: its ancestors and binned traits of its text."""
    result = []
    for b in page:
        n = len(b.text)
        share = min(4, 4 * b.linked // max(n, 1))
        result.append({*b.above, f"length {min(8, int(math.log2(n + 1)))}", f"links {share}",
                       "ends a sentence" if b.text[-1] in ".!?:;\"'" else "no sentence end",
                       *(["rights"] if "©" in b.text else [])})
    return result


@dataclass
class Field:
    """Weights in favour of main text: by feature, for the first block, and by the labels of
    two blocks in a row."""

    weight: dict[str, float]
    first: float
    follow: list[list[float]]

    def labels(self, page: list[Block]) -> list[bool]:
        """Viterbi's algorithm for two labels."""
        other, main = 0.0, self.first
        (oo, om), (mo, mm) = self.follow
        back, get = [], self.weight.get
        for i, features in enumerate(traits(page)):
            if i:
                a, b, c, d = other + oo, main + mo, other + om, main + mm
                back.append((b > a, d >= c))
                other, main = max(a, b), max(c, d)
            main += sum([get(f, 0.0) for f in features])
        label = main >= other
        result = [label]
        for step in reversed(back):
            label = step[label]
            result.append(label)
        return result[::-1]

    def main_text(self, html: str) -> str:
        page = blocks(html)
        return "\n".join(b.text for b, main in zip(page, self.labels(page) if page else []) if main)


def train(pages: list[tuple[str, str]], steps: int = 150, rate: float = 0.2, ridge: float = 2e-4) -> Field:
    """Maximises the conditional likelihood of labelled pages, given as (html, main text) with
    one line per main block. All pages move forward and backward through the chain together."""
    chains = [(traits(page), [b.text in lines for b in page]) for html, text in pages
              for page, lines in [(blocks(html), set(text.split("\n")))] if page]
    names = sorted({f for features, _ in chains for block in features for f in block})
    place = {f: i for i, f in enumerate(names)}
    longest = max(len(y) for _, y in chains)
    x = np.zeros((len(chains), longest, len(names)), dtype=np.float32)
    y = np.zeros((len(chains), longest), dtype=int)
    size = np.array([len(labels) for _, labels in chains])
    for k, (features, labels) in enumerate(chains):
        y[k, :len(labels)] = labels
        for i, block in enumerate(features):
            x[k, i, [place[f] for f in block]] = 1
    real = np.arange(longest) < size[:, None]
    theta = np.zeros(len(names) + 5)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    flat, n = x.reshape(-1, len(names)), real.sum()
    for step in range(1, steps + 1):
        emit = np.zeros((len(chains), longest, 2))
        emit[..., 1] = (flat @ theta[:-5].astype(np.float32)).reshape(real.shape)
        emit[:, 0, 1] += theta[-5]
        follow = theta[-4:].reshape(2, 2)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for i in range(1, longest):
            ahead[:, i] += np.logaddexp.reduce(ahead[:, i - 1, :, None] + follow, axis=1)
        for i in range(longest - 2, -1, -1):
            step_back = np.logaddexp.reduce(follow + (emit + behind)[:, i + 1, None, :], axis=2)
            behind[:, i] = np.where(real[:, i + 1, None], step_back, 0)
        total = np.logaddexp.reduce(ahead[np.arange(len(chains)), size - 1], axis=1)[:, None, None]
        belief = np.exp(ahead + behind - total)[..., 1]
        both = np.exp(ahead[:, :-1, :, None] + follow + (emit + behind)[:, 1:, None, :] - total[..., None])
        seen = np.zeros_like(both)
        np.put_along_axis(seen.reshape(*both.shape[:2], 4), (2 * y[:, :-1] + y[:, 1:])[..., None], 1, axis=2)
        error = np.where(real, y - belief, 0)
        slope = np.concatenate([error.reshape(-1).astype(np.float32) @ flat, [error[:, 0].sum()],
                                ((seen - both) * real[:, 1:, None, None]).sum(axis=(0, 1)).reshape(4)]) / n - ridge * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-6)
    return Field(dict(zip(names, map(float, theta[:-5]))), float(theta[-5]), theta[-4:].reshape(2, 2).tolist())


def extract_text(df: DataFrame, labelled: list[tuple[str, str]] | None = None, id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page: page_id, url, its main text and n_chars, the text's length.

    Null or empty html, and pages without main text, give an empty text. Repeated rows give
    repeated results; extra columns are ignored. The field is trained on ``labelled`` pages,
    by default on pages composed from common layouts.
    """
    field = df.sparkSession.sparkContext.broadcast(train(labelled or labelled_pages()))

    def extract(cols):
        found = [field.value.main_text(h) for h in cols["html"]]
        return {"page_id": cols["page_id"], "url": cols["url"], "text": found, "n_chars": list(map(len, found))}

    pages = df.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                      F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return map_batches(pages, extract, {"page_id": "bigint", "url": "string", "text": "string", "n_chars": "bigint"}, rows=200)
