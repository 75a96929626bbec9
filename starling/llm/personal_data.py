"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms. The field labels runs of like characters by their
shapes (kind of character and length) and those of their neighbours, so it also
finds a card number that stands beside another number, or a phone number
without a country code. It is trained on a small table of labelled lines and
decoded by Viterbi, many stretches of text at a time.

All four kinds of data hold a digit or an @, so only stretches around these are
decoded; the rest of a text can hold none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.personal_data_examples import EXAMPLES
from starling.llm.tokens import by_size

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL = r"[A-Za-z0-9._%+-]"
DOMAIN = r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: Each run of characters is tried once, from its start, so long runs take linear time.
EMAIL, EMAIL_HERE = re.compile(rf"(?<!{LOCAL}){LOCAL}++{DOMAIN}"), re.compile(rf"{LOCAL}++{DOMAIN}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARKED = re.compile(r"<(\w+)>(.*?)</\1>", re.DOTALL)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a payment card number."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[re.Match]:
    match = EMAIL.search(text) if "@" in text else None
    while match:
        yield match
        match = EMAIL_HERE.match(text, match.end()) or EMAIL.search(text, match.end())


def pattern_spans(text: str) -> list[Span]:
    """Data in its usual forms: (kind, start, end), by kind and place. Places count characters.

    An IP address has parts up to 255, a card 16 to 19 digits with a right
    check digit, and a phone number a plus and 8 to 15 digits.
    """
    found = [("email", *m.span()) for m in _emails(text)]
    if not re.search("[0-9]", text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def marked_spans(line: str) -> tuple[str, list[Span]]:
    """A line without its marks such as ``<phone>...</phone>``, and what they enclose."""
    text, spans, end = "", [], 0
    for m in MARKED.finditer(line):
        text += line[end : m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text, end = text + m[2], m.end()
    return text + line[end:], spans


#: Characters of one class form a run. All others up to 127 are of class 1, the rest are letters of class 2.
CLASSES = ["\0", "", "", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r\v\f", "\n", "@", ".", "-", "+", "(", ")", "_%", ":", "/"]
CLASS_OF = np.full(129, 1, np.uint8)
for _number, _members in enumerate(CLASSES):
    CLASS_OF[[ord(c) for c in _members]] = _number
CLASS_OF[128] = 2
TEXT_END, LETTERS, DIGIT, BLANK, LINE_END, AT = 0, 3, 4, 5, 6, 7
LENGTHS = 20
BINS = 1 << 14
REACH = 6
LABELS = 1 + 2 * len(KINDS)  # none, and for each kind: its first run, a later run
FORBIDDEN = -1e6


@dataclass
class Runs:
    """The runs of some joined texts that lie near a digit or an @, and the stretches that they form."""

    start: np.ndarray  # in the joined text
    end: np.ndarray
    features: np.ndarray  # hash bins, a row for each run
    stretch: np.ndarray  # first run of each stretch, and the end of the last one


def _card_groups(text: str, kind: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """1 for runs that form a card number with a right check digit, whatever stands beside it."""
    found = np.zeros(len(kind), np.int64)
    for i in np.flatnonzero((kind == DIGIT) & (length >= 16) & (length <= 19)).tolist():
        found[i] = passes_luhn(text[start[i] : start[i] + length[i]])
    four = (kind == DIGIT) & (length == 4)
    gap = np.isin(kind, (BLANK, CLASS_OF[ord("-")])) & (length == 1)
    if len(kind) >= 7:
        grouped = four[:-6] & gap[1:-5] & four[2:-4] & gap[3:-3] & four[4:-2] & gap[5:-1] & four[6:]
        for i in np.flatnonzero(grouped).tolist():
            if passes_luhn(_digits(text[start[i] : start[i + 6] + 4])):
                found[i : i + 7] = 1
    return found


def text_runs(text: str) -> Runs:
    """Cut joined texts, each ended by a NUL, into runs, and describe those near a digit or an @."""
    codes = CLASS_OF[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]
    start = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    kind, length = codes[start].astype(np.int64), np.diff(np.append(start, len(codes)))
    stop = (kind == TEXT_END) | (kind == LINE_END)
    near = np.zeros(len(kind) + 2 * REACH + 1, np.int64)
    seeds = np.flatnonzero((kind == DIGIT) | (kind == AT))
    np.add.at(near, seeds, 1)
    np.add.at(near, seeds + 2 * REACH + 1, -1)
    active = np.flatnonzero((np.cumsum(near)[REACH : REACH + len(kind)] > 0) & ~stop)
    if not len(active):
        return Runs(active, active, np.zeros((0, 1), np.int64), np.zeros(1, np.int64))
    shape = kind * LENGTHS + np.where(kind == DIGIT, np.minimum(length, LENGTHS - 1), np.minimum(length, 4))
    around = np.concatenate([np.zeros(3, np.int64), np.where(stop, 0, shape), np.zeros(3, np.int64)])
    before3, before2, before, here, after, after2, after3 = (around[active + k] for k in range(7))
    wide = around // LENGTHS
    past, coming = (sum(wide[active + 3 + sign * k] << (4 * k) for k in range(4)) for sign in (-1, 1))
    card = _card_groups(text, kind, start, length)
    parts = [here, before, after, before2, after2, before << 9 | here, here << 9 | after, before << 9 | after, past, coming, before2 << 9 | here, here << 9 | after2, here << 1 | card[active], before3 << 18 | before2 << 9 | before, after << 18 | after2 << 9 | after3]
    salted = np.stack([p * 64 + i for i, p in enumerate(parts)], axis=1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    features = (salted >> np.uint64(50)).astype(np.int64)  # the top 14 bits
    first = np.flatnonzero(np.append(True, np.diff(active) != 1))
    return Runs(start[active], start[active] + length[active], features, np.append(first, len(active)))


def _padded(runs: Runs, chosen: np.ndarray) -> np.ndarray:
    """Numbers of the runs of the ``chosen`` stretches, a row each; -1 behind the end."""
    first, size = runs.stretch[:-1][chosen], np.diff(runs.stretch)[chosen]
    place = np.arange(size.max())
    return np.where(place < size[:, None], first[:, None] + place, -1)


@dataclass
class Tagger:
    """A linear-chain conditional random field over runs of characters."""

    weights: np.ndarray  # by feature bin and label
    moves: np.ndarray  # by label and next label

    @staticmethod
    def allowed() -> np.ndarray:
        """0 for moves between labels that can follow each other; a kind's later run only follows a run of that kind."""
        label = np.arange(LABELS)
        later = (label > 0) & (label % 2 == 0)
        same = (label[:, None] + 1) // 2 == (label + 1) // 2
        return np.where(later & ~same, FORBIDDEN, 0.0)

    def label(self, runs: Runs) -> np.ndarray:
        """The likeliest labels of all runs, by Viterbi over stretches of similar length."""
        out, sizes = np.zeros(len(runs.start), np.int64), np.diff(runs.stretch)
        scores = self.weights[runs.features].sum(axis=1)
        scores[runs.stretch[:-1]] += self.allowed()[0]
        order, at = np.argsort(sizes, kind="stable"), 0
        while at < len(order):
            end = min(int(np.searchsorted(sizes[order], sizes[order[at]] * 5 // 4 + 1, "right")), at + 20_000)
            rows = _padded(runs, order[at:end])
            best, came = scores[rows[:, 0]], np.zeros((*rows.shape, LABELS), np.int8)
            for t in range(1, rows.shape[1]):
                ways = best[:, :, None] + self.moves
                came[:, t] = ways.argmax(axis=1)
                on = rows[:, t] >= 0
                best[on] = ways.max(axis=1)[on] + scores[rows[on, t]]
                came[~on, t] = np.arange(LABELS)  # behind the end a label stays
            label = best.argmax(axis=1)
            for t in reversed(range(rows.shape[1])):
                on = rows[:, t] >= 0
                out[rows[on, t]] = label[on]
                label = came[np.arange(len(rows)), t, label]
            at = end
        return out

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """What the field finds in each text."""
        runs = text_runs("\0".join(t.replace("\0", "\1") for t in texts) + "\0")
        found: list[list[Span]] = [[] for _ in texts]
        if not len(runs.start):
            return found
        labels = self.label(runs)
        ends = np.cumsum([len(t) + 1 for t in texts])
        first = np.flatnonzero(labels % 2 == 1)
        for i, text in zip(first.tolist(), np.searchsorted(ends, runs.start[first], "right").tolist(), strict=True):
            j = i + 1
            while j < len(labels) and labels[j] == labels[i] + 1 and runs.start[j] == runs.end[j - 1]:
                j += 1
            base = int(ends[text - 1]) if text else 0
            found[text].append((KINDS[labels[i] // 2], int(runs.start[i]) - base, int(runs.end[j - 1]) - base))
        return found


def _gold_labels(runs: Runs, lines: list[tuple[str, list[Span]]]) -> np.ndarray:
    gold, base = np.zeros(len(runs.start), np.int64), 0
    for text, spans in lines:
        for kind, a, b in spans:
            first, after = np.searchsorted(runs.start, (base + a, base + b))
            gold[first:after] = 2 + 2 * KINDS.index(kind)
            gold[first : min(first + 1, after)] -= 1
        base += len(text) + 1
    return gold


def train_tagger(lines: list[tuple[str, list[Span]]], steps: int = 60, ridge: float = 0.02) -> Tagger:
    """Fit the field to labelled lines by full gradients of the likelihood, with steps sized by sign changes."""
    runs, allowed = text_runs("\0".join(text.replace("\0", "\1") for text, _ in lines) + "\0"), Tagger.allowed()
    weights, gold = np.zeros((BINS, LABELS)), _gold_labels(runs, lines)
    if not len(gold):
        return Tagger(weights, allowed)
    # Longest stretches first: at each place, the rows that reach so far come first.
    rows = _padded(runs, np.argsort(-np.diff(runs.stretch), kind="stable"))
    places = [rows[: int((rows[:, t] >= 0).sum()), t] for t in range(rows.shape[1])]
    used, bins = np.unique(runs.features, return_inverse=True)
    bins = bins.reshape(runs.features.shape)
    by_bin = np.argsort(bins, axis=None, kind="stable")
    bin_starts, run_of = np.searchsorted(bins.ravel()[by_bin], np.arange(len(used))), by_bin // bins.shape[1]

    def counts(share: np.ndarray) -> np.ndarray:
        return np.add.reduceat(share[run_of], bin_starts)

    label = np.eye(LABELS)[gold]
    moved = sum(label[a[: len(b)]].T @ label[b] for a, b in zip(places, places[1:])) + np.zeros((LABELS, LABELS))
    wanted = np.concatenate([counts(label), moved])
    value = np.zeros(wanted.shape)
    size, last = np.full(value.shape, 0.1), np.zeros(value.shape)
    for _ in range(steps):
        score, move = value[: len(used)][bins].sum(axis=1), np.exp(value[len(used) :] + allowed)
        score[places[0]] += allowed[0]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        ahead, back, norm = score.copy(), np.ones(score.shape), np.ones((len(gold), 1))
        for t, here in enumerate(places):
            if t:
                ahead[here] *= ahead[places[t - 1][: len(here)]] @ move
            norm[here] = ahead[here].sum(axis=1, keepdims=True)
            ahead[here] /= norm[here]
        made = np.zeros_like(move)
        for before, here in reversed(list(zip(places, places[1:]))):
            before, coming = before[: len(here)], score[here] * back[here] / norm[here]
            back[before] = coming @ move.T
            made += ahead[before].T @ coming * move
        slope = wanted - np.concatenate([counts(ahead * back), made]) - ridge * value
        same = np.sign(slope) * np.sign(last)
        size = np.clip(np.where(same > 0, size * 1.2, np.where(same < 0, size * 0.5, size)), 1e-6, 1.0)
        last = np.where(same < 0, 0.0, slope)
        value = value + np.sign(last) * size
    weights[used] = value[: len(used)]
    return Tagger(weights, value[len(used) :] + allowed)


def corpus_examples(docs: DataFrame, text: str = "text", most: int = 2_000, longest: int = 1_000) -> list[tuple[str, list[Span]]]:
    """At most ``most`` different lines of the corpus with a digit or an @, labelled by the patterns.

    They show the field what ordinary numbers of this corpus look like. Lines
    are chosen by hash, repeated ones once; those over ``longest`` characters
    are not used for training.
    """
    lines = docs.select(F.explode(F.split(F.col(f"`{text}`"), "\n")).alias("line")).where(F.col("line").rlike("[0-9@]") & (F.length("line") <= longest))
    binned = lines.groupBy(F.pmod(F.xxhash64("line"), F.lit(most)).alias("bin")).agg(F.min_by("line", F.crc32(F.col("line").cast("binary"))).alias("line"))
    return [(r.line, pattern_spans(r.line)) for r in binned.sort("bin").collect()]


def fit_tagger(docs: DataFrame, text: str = "text", marked: Iterable[str] = EXAMPLES) -> Tagger:
    """Train the field on ``marked`` lines and on lines of the corpus (see :func:`corpus_examples`)."""
    return train_tagger([*map(marked_spans, marked), *corpus_examples(docs, text)])


def find_personal_data(docs: DataFrame, keep: list[str], tagger: Tagger, text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``base`` and ``added``: arrays of (kind, start, end) in each whole text.

    ``base`` is what the patterns find; ``added`` is what the field finds
    beside it, never overlapping. Both are ordered by kind, then place, in
    characters, the end excluded. NULL and empty texts hold nothing.
    """
    chosen = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    span = T.ArrayType(T.StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, limit=2_000_000):
            texts = batch["text"].to_pylist()
            base = [pattern_spans(t) for t in texts]
            added = [beside(a, b) for a, b in zip(shared.value.spans(texts), base, strict=True)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in c], arrow) for c in (base, added)]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], names=["row", "base", "added"])

    found = chosen.mapInArrow(run, T.StructType([chosen.schema["row"]]).add("base", span).add("added", span))
    return found.select("row.*", "base", "added")


def beside(found: list[Span], base: list[Span]) -> list[Span]:
    """The spans that overlap none of ``base``, by kind and place."""
    taken = sorted((a, b) for _, a, b in base)
    starts, ends = np.array([a for a, _ in taken]), np.maximum.accumulate([b for _, b in taken]) if taken else None
    free = [s for s in found if not taken or (k := int(np.searchsorted(starts, s[2]))) == 0 or ends[k - 1] <= s[1]]
    return sorted(free, key=lambda s: (KINDS.index(s[0]), s[1]))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def in_order(*spans: str) -> Column:
    """The spans of several columns as one array, by kind as in KINDS, then place."""
    return F.concat(*[F.array_sort(of_kind(F.concat(*spans), k)) for k in KINDS])


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
