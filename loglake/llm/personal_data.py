"""Personal data in texts: e-mail addresses, IPv4 addresses, payment cards and phone numbers.

Patterns find the usual forms. A character-level bidirectional LSTM with a CRF on top, trained in
numpy on spans labelled in the corpus itself, adds spans in forms the patterns miss, such as stray
spaces, other separators and phone numbers without a plus sign. It learns them from copies of the texts
in which the spans are rewritten so. What it adds must still hold a right number of digits, a valid
checksum or an address, and never touches a pattern's span. The network reads overlapping windows around every digit and ``@``, without which
no kind of personal data here exists; where windows overlap, each character takes the label of the
window in which it lies further from the edge, and spans are read from those labels.

Null and empty texts have no spans, repeated rows each get their own, and without a labelled span in
the corpus only patterns are used. Offsets count code points, ends exclusive.
"""

from __future__ import annotations

import random
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.llm.storage import stored_small
from loglake.plans.inputs import table_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

DIGIT_OR_AT = re.compile(r"[0-9@]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL = re.compile("[A-Za-z0-9._%+-]+" + DOMAIN.pattern)
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW, STEP = 64, 32
#: Expected number of windows that the network is trained on around spans of each kind, and away from
#: them; and the most that one text has of each.
TRAINING_WINDOWS, TEXT_WINDOWS = 1200, 4


def luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def holds(kind: str, text: str) -> bool:
    """Whether a span's text can be of its kind, whatever separates its digits."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "email":
        return EMAIL.fullmatch(re.sub(r"[\s\[\]()]", "", text)) is not None
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return 9 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and (text[start - 1] in "._%+-" or text[start - 1].isascii() and text[start - 1].isalnum()):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        else:
            free = at + 1
        at = text.find("@", free)


def base_spans(text: str | None) -> list[Span]:
    """Spans of the usual forms, by kind, then place."""
    if not text or not DIGIT_OR_AT.search(text):
        return []
    out = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        out += [(kind, *m.span()) for m in pattern.finditer(text) if holds(kind, m[0])]
    return out


def rewritten(kind: str, found: str, pick: random.Random) -> str:
    """A span's text in a form that the patterns miss."""
    if kind == "email":
        at, dot = pick.choice([(" @ ", "."), ("@ ", "."), (" @", "."), ("@", "[.]"), ("@", " . "), (" @ ", " . ")])
        name, domain = found.split("@")
        return name + at + domain.replace(".", dot)
    if kind == "ip":
        return found.replace(".", pick.choice([" . ", ". ", " .", "[.]", "(.)"]))
    digits, mark = re.sub("[^0-9]", "", found), pick.choice([".", "/", "  ", " - ", "_"])
    if kind == "card":
        return mark.join(digits[i:i + 4] for i in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", found)
    if len(groups) < 3:
        groups = [digits[:2], digits[2:5], digits[5:]]
    return pick.choice(["", "", "00"]) + pick.choice([mark, " ", "-"]).join(groups)


def varied(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its spans rewritten, and where they are then. Equal texts vary alike."""
    pick = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    parts, moved, done, length = [], [], 0, 0
    for kind, begin, end in sorted(spans, key=lambda s: s[1]):
        if begin < done:
            continue
        parts += [text[done:begin], rewritten(kind, text[begin:end], pick)]
        length += begin - done
        moved.append((kind, length, length + len(parts[-1])))
        length, done = length + len(parts[-1]), end
    return "".join([*parts, text[done:]]), moved


def window_starts(text: str) -> list[int]:
    """Starts of the windows that cover every digit and @ with half a window around it."""
    starts: list[int] = []
    for found in DIGIT_OR_AT.finditer(text):
        cell = found.start() // STEP
        starts += [c * STEP for c in range(max(cell - 1, 0), cell + 1) if not starts or c * STEP > starts[-1]]
    return starts


def codes_of(text: str, start: int) -> np.ndarray:
    """A window's characters as numbers: ASCII codes, 1 for others, 0 past the end."""
    part = np.frombuffer(text[start:start + WINDOW].encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.pad(np.where(part < 128, part, 1), (0, WINDOW - len(part))).astype(np.uint8)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """A bidirectional LSTM over characters with CRF transitions between labels."""

    def __init__(self, hidden: int = 16, embedded: int = 12, labels: int = len(KINDS) + 1, seed: int = 3):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.p = {"embed": start(128, embedded) * 4, "out": start(2 * hidden, labels),
                  "bias": np.zeros(labels, np.float32), "move": np.zeros((labels, labels), np.float32)}
        for way in ("ahead", "back"):
            self.p[way] = start(embedded + hidden + 1, 4 * hidden)
            self.p[way][-1, :hidden] = 1  # gates start out remembering

    def _lstm(self, x: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States for x (time, rows, features); gates are forget, input, output and new value."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        out = np.empty((*x.shape[:2], self.hidden), np.float32)
        ahead = x @ w[:x.shape[2]] + w[-1]
        n = self.hidden
        for t in range(len(x)):
            gates = ahead[t] + h @ w[x.shape[2]:-1]
            gates[:, :3 * n] = sigmoid(gates[:, :3 * n])
            gates[:, 3 * n:] = np.tanh(gates[:, 3 * n:])
            before = h, c
            c = gates[:, :n] * c + gates[:, n:2 * n] * gates[:, 3 * n:]
            h = gates[:, 2 * n:3 * n] * np.tanh(c)
            out[t] = h
            if keep is not None:
                keep.append((gates, *before, c))
        return out

    def _lstm_gradient(self, x, w, kept, d_out) -> tuple[np.ndarray, np.ndarray]:
        n, features = self.hidden, x.shape[2]
        d_w, d_x = np.zeros_like(w), np.zeros_like(x)
        d_h = d_c = np.zeros_like(d_out[0])
        for t in reversed(range(len(x))):
            gates, h, c_before, c = kept[t]
            forget, enter, leave, new = (gates[:, i * n:(i + 1) * n] for i in range(4))
            d_h, bent = d_h + d_out[t], np.tanh(c)
            d_c = d_c + d_h * leave * (1 - bent**2)
            d_gates = np.concatenate([d_c * c_before * forget * (1 - forget), d_c * new * enter * (1 - enter),
                                      d_h * bent * leave * (1 - leave), d_c * enter * (1 - new**2)], axis=1)
            d_w[:features] += x[t].T @ d_gates
            d_w[features:-1] += h.T @ d_gates
            d_w[-1] += d_gates.sum(0)
            d_x[t], d_h, d_c = d_gates @ w[:features].T, d_gates @ w[features:-1].T, d_c * forget
        return d_w, d_x

    def _scores(self, codes: np.ndarray, keep: tuple[list, list] | None = None):
        x = self.p["embed"][codes.T]
        ahead, back = (self._lstm(part, self.p[way], keep and keep[i])
                       for i, (way, part) in enumerate((("ahead", x), ("back", x[::-1]))))
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return x, states, states @ self.p["out"] + self.p["bias"]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The CRF's log loss of labelled windows (rows, time), and its gradients."""
        keep: tuple[list, list] = ([], [])
        x, states, scores = self._scores(codes, keep)
        move, rows, y = self.p["move"], np.arange(len(codes)), labels.T
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, len(scores)):
            alpha[t] = scores[t] + log_sum(alpha[t - 1][:, :, None] + move, 1)
            s = len(scores) - 1 - t
            beta[s] = log_sum(move + (scores[s + 1] + beta[s + 1])[:, None, :], 2)
        total = log_sum(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores + beta)[1:, :, None, :] - total[:, None, None])
        d_move = pairs.sum((0, 1))
        np.subtract.at(d_move, (y[:-1], y[1:]), 1)
        true = np.take_along_axis(scores, y[:, :, None], 2).sum() + move[y[:-1], y[1:]].sum()
        for t in range(len(y)):
            d_scores[t, rows, y[t]] -= 1
        d_states = d_scores @ self.p["out"].T
        out = {"out": np.einsum("tbh,tbl->hl", states, d_scores), "bias": d_scores.sum((0, 1)), "move": d_move}
        out["ahead"], d_x = self._lstm_gradient(x, self.p["ahead"], keep[0], d_states[:, :, :self.hidden])
        out["back"], d_back = self._lstm_gradient(x[::-1], self.p["back"], keep[1], d_states[::-1, :, self.hidden:])
        out["embed"] = np.zeros_like(self.p["embed"])
        np.add.at(out["embed"], codes.T, d_x + d_back[::-1])
        return float(total.sum() - true) / len(codes), {k: v / len(codes) for k, v in out.items()}

    def fit(self, codes: np.ndarray, labels: np.ndarray, steps: int = 480, rows: int = 64, rate: float = 0.02) -> float:
        """Adam over random batches; returns the last loss."""
        random, loss = np.random.default_rng(5), 0.0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            some = random.integers(0, len(codes), rows)
            loss, gradients = self.gradients(codes[some], labels[some])
            for k, g in gradients.items():
                g = np.clip(g, -1, 1)
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                size = rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
                self.p[k] = (self.p[k] - size * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return loss

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best labels (rows, time) of windows."""
        scores = self._scores(codes)[2]
        best, back = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.p["move"]
            back.append(ways.argmax(1))
            best = scores[t] + ways.max(1)
        labels = [best.argmax(1)]
        for came in reversed(back):
            labels.append(came[np.arange(len(codes)), labels[-1]])
        return np.stack(labels[::-1], axis=1).astype(np.uint8)


def labelled(text: str, start: int, spans: Iterable[Span]) -> np.ndarray:
    labels = np.zeros(WINDOW, np.uint8)
    for kind, begin, end in spans:
        labels[max(begin - start, 0):max(end - start, 0)] = KINDS.index(kind) + 1
    return labels


def evenly(values: list, most: int = TEXT_WINDOWS) -> list:
    return values[::-(-len(values) // most) or 1]


def training_windows(text: str, spans: list[Span]) -> list[tuple[str | None, int]]:
    """Starts of a few of the text's windows around its ``spans`` of each kind, with the kind, and of a
    few that touch no span, with None."""
    free, out = set(window_starts(text)), []
    touched = {span: [c * STEP for c in range(max(span[1] // STEP - 1, 0), (span[2] - 1) // STEP + 1) if c * STEP in free]
               for span in spans}
    for kind in KINDS:
        around = {s for span in evenly([span for span in spans if span[0] == kind]) for s in touched[span]}
        out += [(kind, s) for s in evenly(sorted(around))]
    free.difference_update(*touched.values())
    return out + [(None, s) for s in evenly(sorted(free))]


def train(docs: DataFrame, windows: int = TRAINING_WINDOWS, steps: int = 480) -> Tagger | None:
    """A tagger fitted on about ``windows`` different windows around spans of each kind, half of them in
    rewritten texts, and as many without a span; None if no text has a span. All texts are searched, so
    rare kinds are learnt too; the bound keeps what reaches the driver small. Windows are drawn by their
    hash and sorted, so the same texts give the same tagger in any order."""

    @F.pandas_udf("array<struct<kind: string, codes: binary, labels: binary>>")
    def windows_of(texts: pd.Series) -> pd.Series:
        def of(text: str) -> list[dict]:
            spans = base_spans(text)
            return [{"kind": kind, "codes": codes_of(form, s).tobytes(), "labels": labelled(form, s, places).tobytes()}
                    for form, places in ([(text, spans), varied(text, spans)] if spans else [(text, spans)])
                    for kind, s in training_windows(form, places)]
        return texts.map(of)

    marked = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    found = stored_small(marked.select(F.explode(windows_of("text")).alias("w")).select("w.*").distinct(), "labelled")
    counts = {r["kind"]: r["count"] for r in found.groupBy("kind").count().collect()}
    if not counts.keys() - {None}:
        return None
    share = F.lit(1.0)
    for kind, count in counts.items():
        share = F.when(F.col("kind").eqNullSafe(F.lit(kind)), windows / count).otherwise(share)
    drawn = F.pmod(F.xxhash64("codes", "labels"), F.lit(1 << 30)) / (1 << 30)
    rows = sorted((r["codes"], r["labels"]) for r in found.where(drawn < share).collect())
    codes, labels = (np.frombuffer(b"".join(column), np.uint8).reshape(-1, WINDOW) for column in zip(*rows, strict=True))
    tagger = Tagger()
    tagger.fit(codes, labels.astype(np.int64), steps)
    return tagger


def trimmed(text: str, begin: int, end: int) -> tuple[int, int] | None:
    """A span without spaces and punctuation at its ends; None if it would cut a word or number."""
    while begin < end and not (text[begin].isalnum() or text[begin] in "+("):
        begin += 1
    while begin < end and not text[end - 1].isalnum():
        end -= 1
    cut = text[begin - 1:begin].isalnum() and text[begin:begin + 1].isalnum() or text[end:end + 1].isalnum()
    return None if begin == end or cut else (begin, end)


def added_spans(texts: list[str], base: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds beside the ``base`` ones, for each text."""
    out: list[list[Span]] = []
    for text, known in zip(texts, base, strict=True):
        starts = window_starts(text)
        found: list[Span] = []
        run: list[tuple[int, np.ndarray]] = []
        for at in range(0, len(starts), 1024):
            some = starts[at:at + 1024]
            run += zip(some, tagger.decode(np.stack([codes_of(text, s) for s in some])), strict=True)
        for labels, begin in _reconciled(run):
            edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
            for a, b in zip(edges, edges[1:], strict=False):
                span = trimmed(text, begin + int(a), min(begin + int(b), len(text)))
                if labels[a] and span and not any(s < span[1] and span[0] < e for _, s, e in known) \
                        and holds(KINDS[labels[a] - 1], text[slice(*span)]):
                    found.append((KINDS[labels[a] - 1], *span))
        out.append(found)
    return out


def _reconciled(windows: list[tuple[int, np.ndarray]]) -> Iterator[tuple[np.ndarray, int]]:
    """Labels of each stretch that neighbouring windows cover, and its start."""
    half, stretch, begin, last = (WINDOW - STEP) // 2, [], 0, None
    for start, labels in windows:
        if last is None or start != last + STEP:
            if stretch:
                yield np.concatenate(stretch), begin
            stretch, begin = [labels], start
        else:
            stretch[-1] = stretch[-1][:len(stretch[-1]) - half]
            stretch.append(labels[half:])
        last = start
    if stretch:
        yield np.concatenate(stretch), begin


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """doc_id and two arrays of spans (kind, begin, end) of ``docs`` (doc_id, text): ``base`` by the
    patterns, and ``added`` by the tagger; both by kind, then place."""
    spans = "array<struct<kind: string, begin: int, end: int>>"

    @F.pandas_udf(f"base {spans}, added {spans}")
    def find(texts: pd.Series) -> pd.DataFrame:
        base = [base_spans(t) for t in texts]
        marked = [i for i, t in enumerate(texts) if tagger and t and DIGIT_OR_AT.search(t)]
        added: list[list[Span]] = [[] for _ in base]
        for i, more in zip(marked, added_spans([texts.iloc[i] for i in marked], [base[i] for i in marked], tagger), strict=True):
            added[i] = more
        return pd.DataFrame({name: [[dict(zip(("kind", "begin", "end"), s, strict=True)) for s in row] for row in rows]
                             for name, rows in (("base", base), ("added", added))})

    return docs.select("doc_id", find("text").alias("s")).select("doc_id", "s.base", "s.added")


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """How many spans of each kind every document has in the usual forms, their digest, and all
    spans as text."""
    docs = table_of(spark, root, "documents")
    found = find_personal_data(docs, train(docs))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rank = F.array(*[F.lit(k) for k in KINDS])
    every = F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(
        F.array_position(rank, s["kind"]).alias("rank"), s["begin"].alias("begin"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.encode(listed(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
                        listed(every).alias("spans"))
