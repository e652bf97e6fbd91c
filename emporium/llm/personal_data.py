"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find the regular forms. A linear-chain conditional random field
over token shapes adds irregular ones, such as phone numbers without a country
code. It is trained from a small table of labelled lines, and decoded with the
Viterbi algorithm for many stretches of text at once. Every span it may name
holds a digit or an @, so only text near these characters is decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.personal_data_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# An IP address can start only where a run of digits does, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain; found from each @, so that long words are read once."""
    done = 0
    while (at := text.find("@", done)) >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, in order; kinds may overlap."""
    spans = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for match in IP.finditer(text):
        if all(len(value := part.lstrip("0")) <= 3 and int(value or 0) <= 255 for part in match.group().split(".")):
            spans.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= sum(map(str.isdigit, match.group())) <= 15:
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


TOKEN = re.compile(r"[^\W\d_]{1,64}|[0-9]{1,32}|[^\w\s]|\s+|[\w]")
CUE = re.compile(r"[0-9@]")
#: Characters decoded on either side of a digit or @.
REACH = 40
#: Most tokens that are decoded at once, and how many of them the next stretch shares: more than twice the longest number written digit by digit.
STRETCH, SHARED = 256, 96
HINTS = {"phone", "tel", "telephone", "mobile", "fax", "call", "ring", "reach", "contact", "card", "visa", "number",
         "mail", "email", "write", "server", "host", "ip", "from", "page", "order", "version", "isbn"}


def shape(token: str) -> str:
    if token.isspace():
        return "space" if "\n" not in token else "line"
    if token[0] in "0123456789":
        return f"digits{min(len(token), 7)}"
    if token.isalpha():
        lower = token.lower()
        return lower if lower in HINTS else "Word" if token[0].isupper() else "word"
    return token if token.isascii() else "sign"


class PersonalDataModel:
    """Linear-chain conditional random field: a weight per state for the shapes at and around a token, and per pair of states."""

    AROUND = (-3, -2, -1, 0, 1, 2, 3)

    def __init__(self, examples: str = EXAMPLES, steps: int = 150):
        lines = [self._read(line) for line in examples.strip().splitlines()]
        self.shapes = {s: i + 2 for i, s in enumerate(sorted({s for shapes, _ in lines for s in shapes}))}  # 0: outside, 1: unknown
        self.states = 1 + 2 * len(KINDS)  # none, then first and further tokens of each kind
        size = max(len(shapes) for shapes, _ in lines)
        shapes, states = np.zeros((len(lines), size), int), np.zeros((len(lines), size), int)
        for i, (own, marks) in enumerate(lines):
            shapes[i, : len(own)], states[i, : len(own)] = [self.shapes[s] for s in own], marks
        self.weights = np.zeros((len(self.AROUND), len(self.shapes) + 2, self.states))
        self.moves = np.zeros((self.states, self.states))
        self.allowed = np.zeros((self.states, self.states))
        for kind in range(len(KINDS)):  # a further token follows only its own kind
            self.allowed[:, 2 + 2 * kind] = -1e4
            self.allowed[[1 + 2 * kind, 2 + 2 * kind], 2 + 2 * kind] = 0
        self._train(shapes, states, np.array([len(s) for s, _ in lines]), steps)

    @staticmethod
    def _read(line: str) -> tuple[list[str], list[int]]:
        shapes, states, kind, first = [], [], None, False
        for part in re.split(r"(</?\w+>)", line):
            if part.startswith("</"):
                kind = None
            elif part.startswith("<"):
                kind, first = KINDS.index(part[1:-1]), True
            else:
                for token in TOKEN.findall(part):
                    shapes.append(shape(token))
                    states.append(0 if kind is None else 1 + 2 * kind + (not first))
                    first = False
        return shapes, states

    def _around(self, shapes: np.ndarray) -> Iterator[np.ndarray]:
        edge = max(self.AROUND)
        padded = np.pad(shapes, ((0, 0), (edge, edge)))
        for shift in self.AROUND:
            yield padded[:, edge + shift : edge + shift + shapes.shape[1]]

    def _scores(self, shapes: np.ndarray) -> np.ndarray:
        return sum(w[near] for w, near in zip(self.weights, self._around(shapes)))

    def _train(self, shapes: np.ndarray, states: np.ndarray, sizes: np.ndarray, steps: int) -> None:
        """Maximum likelihood with a small penalty on the weights; gradients by the forward-backward algorithm."""
        rows, size = shapes.shape
        inside = np.arange(size) < sizes[:, None]
        eye = np.eye(self.states)
        total = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            scores, moves = self._scores(shapes), self.moves + self.allowed
            forward, backward = np.zeros((size, rows, self.states)), np.zeros((size, rows, self.states))
            forward[0] = scores[:, 0]
            for t in range(1, size):
                step = np.logaddexp.reduce(forward[t - 1][:, :, None] + moves, axis=1) + scores[:, t]
                forward[t] = np.where(inside[:, t, None], step, forward[t - 1])
            for t in range(size - 2, -1, -1):
                step = np.logaddexp.reduce(moves + (scores[:, t + 1] + backward[t + 1])[:, None, :], axis=2)
                backward[t] = np.where(inside[:, t + 1, None], step, 0)
            norm = np.logaddexp.reduce(forward[-1], axis=1)
            error = eye[states] - np.exp(forward + backward - norm[:, None]).transpose(1, 0, 2)
            error[~inside] = 0
            slopes = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
            for slope, near in zip(slopes[0], self._around(shapes)):
                np.add.at(slope, near, error)
            for t in range(1, size):
                both = forward[t - 1][:, :, None] + moves + (scores[:, t] + backward[t])[:, None, :] - norm[:, None, None]
                seen = eye[states[:, t - 1]][:, :, None] * eye[states[:, t]][:, None, :]
                slopes[1] += ((seen - np.exp(both)) * inside[:, t, None, None]).sum(axis=0)
            for weight, slope, squares in zip((self.weights, self.moves), slopes, total):
                slope -= 0.05 * weight
                squares += slope**2
                weight += 0.3 * slope / np.sqrt(squares + 1e-8)

    def decode(self, stretches: list[list[int]]) -> list[np.ndarray]:
        """The best states of each stretch of shape numbers; stretches of similar length are decoded together."""
        result, order = [np.zeros(0, int)] * len(stretches), sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
        for at in range(0, len(order), 512):
            chosen = order[at : at + 512]
            sizes = np.array([len(stretches[i]) for i in chosen])
            shapes = np.zeros((len(chosen), sizes.max()), int)
            for row, i in enumerate(chosen):
                shapes[row, : sizes[row]] = stretches[i]
            scores, moves = self._scores(shapes), self.moves + self.allowed
            best, back = scores[:, 0] + self.allowed[0], np.zeros((shapes.shape[1], len(chosen), self.states), np.int8)
            for t in range(1, shapes.shape[1]):
                ways = best[:, :, None] + moves
                back[t] = ways.argmax(axis=1)
                step = ways.max(axis=1) + scores[:, t]
                ended = t >= sizes
                back[t, ended] = np.arange(self.states)
                best = np.where(ended[:, None], best, step)
            states = np.zeros(shapes.shape, int)
            states[:, -1] = best.argmax(axis=1)
            for t in range(shapes.shape[1] - 1, 0, -1):
                states[:, t - 1] = back[t, np.arange(len(chosen)), states[:, t]]
            for row, i in enumerate(chosen):
                result[i] = states[row, : sizes[row]]
        return result

    def find(self, texts: list[str]) -> list[list[Span]]:
        """All spans that the model names in each text."""
        where, stretches = [], []
        for i, text in enumerate(texts):
            for a, b in regions_of(text):
                tokens = list(TOKEN.finditer(text, a, b))
                shapes = [self.shapes.get(shape(t.group()), 1) for t in tokens]
                parts = [shapes[at : at + STRETCH] for at in range(0, max(len(shapes) - SHARED, 1), STRETCH - SHARED)]
                where.append((i, tokens, len(parts)))
                stretches += parts
        found: list[list[Span]] = [[] for _ in texts]
        decoded = iter(self.decode(stretches))
        for i, tokens, count in where:
            states = joined([next(decoded) for _ in range(count)])
            starts = np.flatnonzero(states % 2 == 1)
            for a in starts:
                b = a + 1
                while b < len(states) and states[b] == states[a] + 1:
                    b += 1
                start, end = tokens[a].start(), tokens[b - 1].end()
                if CUE.search(text := texts[i][start:end]) and plausible(int(states[a]) // 2, text):
                    found[i].append((start, int(states[a]) // 2, end))
        return found


def plausible(kind: int, text: str) -> bool:
    """Does a span hold as many digits, or an @, as its kind needs?"""
    digits = sum(c in "0123456789" for c in text)
    return ("@" in text, digits >= 4, 12 <= digits <= 19, 9 <= digits <= 15)[kind]


def regions_of(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text within REACH of a digit or @."""
    start = end = None
    for cue in CUE.finditer(text):
        at = cue.start()
        if end is None or at - REACH > end:
            if end is not None:
                yield start, end
            start = max(at - REACH, 0)
        end = at + REACH
    if end is not None:
        yield start, min(end, len(text))


def joined(parts: list[np.ndarray]) -> np.ndarray:
    """The states of a whole region from those of its stretches.

    One stretch hands over to the next at a token for which both have the same
    state, the nearest to the middle of what they share, so no span is cut.
    """
    kept, begin = [], 0
    for part, following in zip(parts, parts[1:]):
        same = np.flatnonzero(part[-SHARED:] == following[:SHARED])
        change = int(same[np.abs(same - SHARED // 2).argmin()]) if len(same) else SHARED // 2
        kept.append(part[begin : len(part) - SHARED + change])
        begin = change
    return np.concatenate([*kept, parts[-1][begin:]])


def all_spans(texts: Iterable[str | None], model: PersonalDataModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the fixed patterns, and these with the model's spans that touch none of them."""
    texts = [text or "" for text in texts]
    for text, named in zip(texts, model.find(texts)):
        fixed = fixed_spans(text)
        yield fixed, sorted(fixed + [s for s in named if all(s[2] <= f[0] or f[2] <= s[0] for f in fixed)])


def show(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(texts: Column) -> Column:
    """A struct for each text: a count for each kind and ``base`` from the fixed patterns, and ``spans`` with all.

    Spans read ``kind:start:end`` in characters, joined by commas in order of
    their start. A null text counts as empty and has none.
    """
    model = PersonalDataModel()

    def run(batch: pd.Series) -> pd.DataFrame:
        rows = []
        for at in range(0, len(batch), 500):
            for fixed, spans in all_spans(batch[at : at + 500], model):
                rows.append((*(sum(s[1] == k for s in fixed) for k in range(len(KINDS))), show(fixed), show(spans)))
        return pd.DataFrame(rows, columns=[*KINDS, "base", "spans"])

    return F.pandas_udf(run, ", ".join(f"{k} long" for k in KINDS) + ", base string, spans string")(texts)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each span of personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``; null stays null.

    Overlapping spans are replaced as one, under the kind that starts first.
    ``n_chars``, if there, is brought up to date; all else stays as it is.
    """
    model = PersonalDataModel()

    def mask(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batch: pd.Series) -> pd.Series:
        masked = []
        for at in range(0, len(batch), 500):
            part = batch[at : at + 500]
            masked += [None if text is None else mask(text, spans) for text, (_, spans) in zip(part, all_spans(part, model))]
        return pd.Series(masked, dtype=object)

    docs = docs.withColumn("text", F.pandas_udf(run, "string")(F.col("text")))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs
