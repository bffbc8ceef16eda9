"""Finds credentials in texts: fixed patterns, and automata inferred from labelled examples.

For each labelled format a prefix tree of its examples is folded into a probabilistic
automaton: states whose outgoing frequencies agree within a Hoeffding bound become one. Part
of a candidate string is a credential if an automaton finds it, with its end, about as likely as
the examples that it was learnt from, compared with random letters, and if its random letters
are likelier to come from the automaton than from ordinary words. Its length is not limited.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerweave.llm.frames import map_batches, texts

# The fixed patterns, in the order in which kinds are listed, and the least length of the part that counts.
BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*BASE, "format"]
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-][A-Za-z0-9_.-]{14,}[A-Za-z0-9_-]")
SEPARATOR = re.compile(r"[._-]")
LEAST = 16  # letters in a credential
MARGIN = 0.4  # in the log-likelihood of a letter; those of words are over 1 apart
ALPHABET = 66  # letters that candidates are made of, and the end

# Published shapes of credentials: pieces of fixed text, or an alphabet and the least and greatest length.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ALNUM = UPPER + LOWER + DIGITS
SHAPES = {
    "ghp": ["ghp_", (ALNUM, 36, 60)],
    "gho": ["gho_", (ALNUM, 36, 60)],
    "ghs": ["ghs_", (ALNUM, 36, 60)],
    "glpat": ["glpat-", (ALNUM + "_-", 20, 50)],
    "xoxb": ["xoxb-", (DIGITS, 10, 13), "-", (DIGITS, 10, 13), "-", (ALNUM, 24, 34)],
    "xoxp": ["xoxp-", (DIGITS, 10, 13), "-", (DIGITS, 10, 13), "-", (ALNUM, 24, 34)],
    "sk_live": ["sk_live_", (ALNUM, 24, 99)],
    "AIza": ["AIza", (ALNUM + "_-", 35, 35)],
    "npm": ["npm_", (ALNUM, 36, 36)],
    "SG": ["SG.", (ALNUM + "_-", 22, 22), ".", (ALNUM + "_-", 43, 43)],
    "ASIA": ["ASIA", (UPPER + DIGITS, 16, 16)],
    "jwt": ["eyJ", (ALNUM, 17, 60), ".eyJ", (ALNUM + "_-", 20, 200), ".", (ALNUM + "_-", 43, 86)],
}

# Everyday words, from which the letters of ordinary text are estimated.
WORDS = """about access account after again all also always analysis and another application area available back bank because
before between board book both business but call can case change check children city class close code come common company
configuration control could country course dashboard data date day description design development different document does down
each economics education end even every example experience fact family few file find first follow form from function general
get give global good government great group growth hand have head help high history home house how important income index
information institute interest into issue just keep know large last later learn let level life like line list little long look
made main make management many market matching may means member method might minister money month more most much must name
national need network never new next night not now number office often old one only open option order other our out over own
package page part party pattern people person place plan play point policy possible power present problem process product
program project provide public question quite rate read really reason region report research result right room same say school
search second section security see service set several should show since small social software some start state still story
student study such system take tell test than that the their them then there these they thing think this three through time
today together trade under until use user value version very want water way week well what when where which while who why will
with without woman word work world would write year you young your"""


def letter_pairs(words: str) -> dict[tuple[str, str], float]:
    """Log-probability of each letter after another one in ordinary words."""
    pairs, before = Counter(zip(words, words[1:])), Counter(words)
    return {(a, b): math.log((pairs[a, b] + 0.2) / (before[a] + 0.2 * 27))
            for a in LOWER + " " for b in LOWER + " "}


PAIRS = letter_pairs(" ".join(WORDS.split()))


def in_words(a: str, b: str) -> float:
    """Log-probability that ``b`` follows ``a`` in names made of ordinary words: mostly in the same
    case, or a small letter after the capital of a word. Digits are rare but come together."""
    if b.isdigit():
        return math.log(0.02 if a.isdigit() else 0.003)
    fold = lambda c: c.lower() if c.isalpha() else " "
    changes = a.isalpha() and b.isalpha() and a.isupper() != b.isupper()
    return PAIRS[fold(a), fold(b)] + (math.log(0.2 if a.isupper() else 0.03) if changes else 0.0)


def examples(each: int = 240, seed: int = 7) -> list[tuple[str, str]]:
    """Invented credentials of the published shapes, labelled with their format."""
    rng = random.Random(seed)
    return [(name, "".join(p if isinstance(p, str) else "".join(rng.choices(p[0], k=rng.randint(*p[1:]))) for p in parts))
            for name, parts in SHAPES.items() for _ in range(each)]


@dataclass(eq=False)
class State:
    seen: int = 0
    passed: dict[str, int] = field(default_factory=dict)  # by next letter, "" for the end
    kids: dict[str, State] = field(default_factory=dict)

    def chance(self, letter: str | None) -> float:
        """Log-probability of the next letter. The more letters have followed just once, the
        likelier is a new one (Good and Turing's estimate)."""
        once = max(sum(n == 1 for n in self.passed.values()), 0.1)
        n = self.passed.get(letter, 0)
        return math.log((n or once / max(ALPHABET - len(self.passed), 1)) / (self.seen + once))

    def follow(self, letter: str | None) -> State:
        """The next state; after a letter not seen here, the one that follows most often."""
        return self.kids.get(letter) or (self.kids[max(self.kids, key=self.passed.get)] if self.kids else self)


def prefix_tree(strings: list[str]) -> State:
    root = State()
    for s in strings:
        node = root
        for c in s:
            node.seen += 1
            node.passed[c] = node.passed.get(c, 0) + 1
            node = node.kids.setdefault(c, State())
        node.seen += 1
        node.passed[""] = node.passed.get("", 0) + 1
    return root


def agree(a: State, b: State, alpha: float) -> bool:
    """Whether both states' futures could come from one distribution (Hoeffding's bound)."""
    bound = math.sqrt(0.5 * math.log(2 / alpha)) * (1 / math.sqrt(a.seen) + 1 / math.sqrt(b.seen))
    if any(abs(a.passed.get(c, 0) / a.seen - b.passed.get(c, 0) / b.seen) > bound for c in a.passed.keys() | b.passed.keys()):
        return False
    return all(agree(a.kids[c], kid, alpha) for c, kid in b.kids.items() if c in a.kids)


def fold(a: State, b: State) -> None:
    """Adds the tree below ``b`` to ``a``."""
    a.seen += b.seen
    for c, n in b.passed.items():
        a.passed[c] = a.passed.get(c, 0) + n
    for c, kid in b.kids.items():
        if c in a.kids:
            fold(a.kids[c], kid)
        else:
            a.kids[c] = kid


def likelihood(state: State, tree: State) -> float:
    """Log-likelihood under ``state`` of all that the examples below ``tree`` go on with."""
    total, waiting = 0.0, [(state, tree)]
    while waiting:
        at, node = waiting.pop()
        for c, n in node.passed.items():
            total += n * at.chance(c)
            if c:
                waiting.append((at.follow(c), node.kids[c]))
    return total


def infer(strings: list[str], alpha: float = 0.001) -> State:
    """The start of the automaton that merging compatible states of the prefix tree leaves."""
    root = prefix_tree(strings)
    settled = {root: None}
    # Merging can hang new branches on any settled state, so all of them are looked at each time.
    while waiting := [(kid.seen, s, c) for s in settled for c, kid in sorted(s.kids.items()) if kid not in settled]:
        _, parent, letter = max(waiting, key=lambda w: w[0])
        state = parent.kids[letter]
        # Nothing joins the start, as only a credential's first letters tell where it begins.
        fits = [s for s in settled if s is not root and agree(s, state, alpha)]
        if fits:
            # Of several compatible states, that under which the examples' other letters are likeliest.
            best = max(fits, key=lambda s: likelihood(s, state))
            parent.kids[letter] = best
            fold(best, state)
        else:
            settled[state] = None
    return root


@dataclass
class Format:
    """An automaton as tables: per state the gain and next state of each letter, and of any
    other letter under None. A gain is the log-likelihood minus that of random letters. It is 0
    for known letters less than twice as likely as random ones, so that long random parts, which
    credentials mostly consist of, count neither for nor against them."""

    steps: list[dict[str | None, tuple[float, int]]]
    chances: list[dict[str | None, float]]  # log-likelihoods of the letters that do not count, else 0
    ends: list[float]
    least: float = 0.0  # likelihood ratio that a credential needs

    @classmethod
    def of(cls, start: State) -> Format:
        places, states = {start: 0}, [start]
        for state in states:
            for kid in state.kids.values():
                if kid not in places:
                    places[kid] = len(states)
                    states.append(kid)
        gain = lambda state, letter: state.chance(letter) + math.log(ALPHABET)
        known = lambda g: g if g > math.log(2) else 0.0
        open_letters = lambda s: {c: 0.0 if known(gain(s, c)) else s.chance(c) for c in s.kids} | {None: s.chance(None)}
        return cls([{**{c: (known(gain(s, c)), places[kid]) for c, kid in s.kids.items()},
                     None: (gain(s, None), places[s.follow(None)])} for s in states], [open_letters(s) for s in states],
                   [gain(s, "") for s in states])

    def ratios(self, s: str, start: int, ends: list[int], first: int = 0) -> list[tuple[int, float]]:
        """The likelihood ratio of the part from ``start`` to each of the rising ``ends`` from the
        ``first`` on, as long as what is read is likelier than random letters."""
        found, state, total, at = [], 0, 0.0, start
        for k in range(first, len(ends)):
            for c in s[at:ends[k]]:
                step = self.steps[state]
                gain, state = step.get(c) or step[None]
                total += gain
                if total < 0:
                    return found
            at = ends[k]
            found.append((at, total + self.ends[state]))
        return found

    def is_random(self, s: str, start: int, end: int) -> bool:
        """Whether the letters that the format leaves open are about as likely in it as in words, or
        likelier. Merged states blur their likelihoods, hence the margin."""
        state, total = 0, 0.0
        for at in range(start, end):
            chance = self.chances[state].get(s[at], self.chances[state][None])
            if chance and at > start:
                total += chance - in_words(s[at - 1], s[at]) + MARGIN
            step = self.steps[state]
            state = (step.get(s[at]) or step[None])[1]
        return total >= 0


def learn(labelled: list[tuple[str, str]]) -> list[Format]:
    """One automaton per label, inferred from two thirds of its examples. The threshold is a
    tenth below the least likely of the others, and always well above random letters."""
    formats = []
    for label in sorted({k for k, _ in labelled}):
        strings = [s for k, s in labelled if k == label]
        found = Format.of(infer([s for i, s in enumerate(strings) if i % 3] or strings))
        least = min(r for s in strings[::3] for _, r in found.ratios(s, 0, [len(s)]) or [(0, 0.0)])
        found.least = max(5.0, 0.9 * least)
        formats.append(found)
    return formats


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place, end) of the fixed patterns, leftmost and non-overlapping per kind."""
    spans = []
    for place, (pattern, group, least) in enumerate(BASE.values()):
        if place == 0 and ":" not in text and "=" not in text:
            continue
        spans += [(m.start(), place, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return sorted(spans)


def by_first_letter(formats: list[Format]) -> dict[str, list[Format]]:
    """The formats in which a credential may begin with each letter."""
    found: dict[str, list[Format]] = {}
    for f in formats:
        for c, (gain, _) in f.steps[0].items():
            if c and gain > 0:
                found.setdefault(c, []).append(f)
    return found


def format_spans(text: str, formats: dict[str, list[Format]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that a learnt format accepts and that no fixed pattern covers. They begin and end
    where a candidate does or at a separator inside it; of several ends the last counts."""
    spans = []
    for m in CANDIDATE.finditer(text):
        cuts = [c.start() for c in SEPARATOR.finditer(text, m.start(), m.end())]
        ends, done = [*cuts, m.end()], m.start()
        for k, start in enumerate([m.start(), *(c + 1 for c in cuts)]):
            if start < done or m.end() - start < LEAST or text[start] not in formats:
                continue
            found = [(e, f) for f in formats[text[start]] for e, r in f.ratios(text, start, ends, k) if r >= f.least and e - start >= LEAST]
            if not found:
                continue
            done = end = max(e for e, _ in found)
            if any(f.is_random(text, start, e) for e, f in found if e == end) and not any(a <= start and end <= b for a, _, b in taken):
                spans.append((start, len(BASE), end))
    return spans


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span, overlapping ones as one, replaced by ``[secret]``."""
    parts, at = [], 0
    for a, _, b in sorted(spans):
        if a >= at:
            parts += [text[at:a], "[secret]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def find_secrets(df: DataFrame, labelled: list[tuple[str, str]] | None = None, id_col: str = "doc_id",
                 text_col: str = "text", carry: bool = False) -> DataFrame:
    """Per row: doc_id, the number of spans of each fixed kind, ``base`` and ``spans`` (all of
    them as kind:start:end, in code points), and ``masked``, the text without its secrets.

    A null or empty text has no spans. Repeated rows give repeated results. Extra columns are
    ignored, or with ``carry`` handed on in a struct named ``row``. ``labelled`` replaces the built-in examples.
    """
    shared = df.sparkSession.sparkContext.broadcast(by_first_letter(learn(labelled or examples())))

    def find(cols):
        base = list(map(base_spans, cols["text"]))
        full = [sorted(b + format_spans(t, shared.value, b)) for t, b in zip(cols["text"], base)]
        count = {f"n_{name}": [sum(s[1] == k for s in b) for b in base] for k, name in enumerate(BASE)}
        return {"doc_id": cols["doc_id"], **count, "base": list(map(written, base)), "spans": list(map(written, full)),
                "masked": [masked(t, s) if s else t for t, s in zip(cols["text"], full)]}

    return map_batches(texts(df, id_col, text_col, carry), find,
                       {"doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint",
                        "base": "string", "spans": "string", "masked": "string"})


def secret_report(found: DataFrame) -> DataFrame:
    """Counts, spans and a digest of the fixed patterns' spans, without the texts."""
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"), "spans")
