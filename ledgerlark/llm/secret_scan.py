"""Credentials in documents: fixed patterns, and a tagger that generalises from them.

The tagger is a linear-chain conditional random field over the words of a line.
It marks each word as the beginning or inside of a secret or as outside, from the
word's shape, its neighbours and the look of the line, and is decoded by Viterbi.
It learns from lines in which the patterns find secrets and from lines without.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlark.llm.tables import read_table, text_or_empty

#: Patterns by kind, with the group whose length counts and its least length.
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I
)
PATTERNS = {"assign": (ASSIGN, 2, 6), "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20)}
#: Runs of fewer characters can't match, so the least length stands in the pattern.
HEX = re.compile(r"[0-9a-f]{24,}")
#: One of these, in lower case, is in every text that ASSIGN matches.
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "tagged")

#: Lines that the tagger learns from, half of them with secrets, and words around a secret.
SAMPLE_LINES, WINDOW = 4000, 24
OUTSIDE, BEGIN, INSIDE = range(3)
WORD = re.compile(r"\S+")
#: Distinct words whose weights a task remembers.
MOST_WORDS = 200_000
#: Stand-ins for ASCII letters and digits that look alike to the features. They are rare characters,
#: so that no word made of them is one that the tagger knows.
LOOK_ALIKES = str.maketrans(ascii_lowercase + ascii_uppercase + digits, "ɋ" * 26 + "Ɋ" * 26 + "٠" * 10)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of what the fixed patterns find, in order."""
    spans = []
    lowered = text.lower()
    for number, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        if any(w in lowered for w in ASSIGN_WORDS) if kind == "assign" else "AKIA" in text:
            found = (m for m in pattern.finditer(text) if len(m[group]) >= least)
            spans += [(m.start(), number, m.end()) for m in found]
    spans += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def shape_features(word: str) -> list[str]:
    """What a word looks like, without regard to which word it is."""
    core = word.strip(punctuation)
    kinds = ["d" if c.isdigit() else "U" if c.isupper() else "l" if c.islower() else "." for c in core]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return [
        f"length {min(len(core).bit_length(), 7)}",
        f"digits {10 * kinds.count('d') // max(1, len(core)) // 2}",
        f"has {''.join(sorted(set(kinds)))}",
        f"changes {min(changes.bit_length(), 5)}",
        f"long mixture {len(core) >= 16 and 'd' in kinds and changes >= 4}",
        f"assigns {'=' in word or ':' in word[:-1]}",
    ]


def plain(word: str) -> str:
    return word.lower().strip(punctuation)[:12]


def before_features(word: str) -> list[str]:
    """What a word says of the one after it."""
    return [f"before {plain(word)}", f"sign before {word[-1:] in ('=', ':')}"]


def two_before_features(word: str) -> list[str]:
    return [f"two before {plain(word)}"]


def after_features(word: str) -> list[str]:
    """What a word says of the one before it."""
    return [f"sign after {word[:1] in ('=', ':')}"]


#: Features of a word by where the word stands that they come from: places from the judged one.
FEATURES = {0: shape_features, -1: before_features, -2: two_before_features, 1: after_features}


def word_features(words: list[str], at: int, of_line: str) -> list[str]:
    """What a word looks like, what stands next to it, and what its line looks like."""
    near = ((words[at + step] if 0 <= at + step < len(words) else "", made) for step, made in FEATURES.items())
    return [feature for word, made in near for feature in made(word)] + [of_line]


def line_feature(line: str) -> str:
    """Whether a line reads like code or settings, or like prose."""
    signs = sum(map(line.count, "={}();"))
    return f"line signs {min(3, 100 * signs // max(1, len(line)))}"


@dataclass
class Tagger:
    """Weights of a linear-chain conditional random field with three tags.

    Every word of every line is scored. A word adds the same weights to itself
    and its neighbours wherever it stands, so these are summed once per distinct
    word, and the words of a line are scored together.
    """

    weights: dict[str, np.ndarray]
    moves: np.ndarray

    def __post_init__(self) -> None:
        self.number: dict[str, int] = {}
        self.n_known = 0
        self.words = {name.split("before ", 1)[1] for name in self.weights if name.startswith(("before ", "two before "))}
        self.known = np.zeros((1024, len(FEATURES), 3))
        #: The most that the moves around one word can add to a path that leaves OUTSIDE there.
        self.most_gain = 2 * max(0.0, float((self.moves - self.moves[OUTSIDE, OUTSIDE]).max()))

    def total(self, features: list[str]) -> np.ndarray:
        return sum((self.weights[f] for f in features if f in self.weights), np.zeros(3))

    def learn_word(self, word: str) -> int:
        """Remember what a word adds to the scores of itself and its neighbours."""
        like = word if plain(word) in self.words else word.translate(LOOK_ALIKES)
        if (at := self.number.get(like)) is None:
            at = self.number[like] = self.n_known
            self.n_known += 1
            if at == len(self.known):
                self.known = np.concatenate([self.known, np.zeros_like(self.known)])
            self.known[at] = [self.total(made(like)) for made in FEATURES.values()]
        self.number[word] = at
        return at

    def scores(self, lines: list[tuple[str, list[str]]]) -> np.ndarray:
        """The score of each tag for all words of (line, words), one after the other."""
        if len(self.number) > MOST_WORDS:
            self.number, self.n_known = {}, 0
        number, learn = self.number, self.learn_word
        # Two empty words between lines stand for the missing neighbours.
        padded = ["", ""]
        for _, words in lines:
            padded += words
            padded += ("", "")
        ids = np.array([number[w] if w in number else learn(w) for w in padded])
        sizes = np.array([len(words) for _, words in lines])
        at = np.arange(sizes.sum()) + 2 * np.repeat(np.arange(1, len(lines) + 1), sizes)
        of_line = np.array([self.weights.get(line_feature(line), np.zeros(3)) for line, _ in lines])
        return sum(
            (self.known[ids[at + step], n] for n, step in enumerate(FEATURES)), np.repeat(of_line, sizes, axis=0)
        )

    def path(self, scores: np.ndarray) -> list[int]:
        """The likeliest tags of a line's words (Viterbi)."""
        score, back = np.array([0.0, 0.0, -np.inf]) + scores[0], []
        for emission in scores[1:]:
            paths = score[:, None] + self.moves
            back.append(paths.argmax(axis=0))
            score = paths.max(axis=0) + emission
        tags = [int(score.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """(start, end) of tagged secrets."""
        lines, starts, start = [], [], 0
        for line in text.split("\n"):
            if words := line.split():
                lines.append((line, words))
                starts.append(start)
            start += len(line) + 1
        if not lines:
            return
        scores = self.scores(lines)
        # Where no word's gain outweighs the moves around it, all words are outside.
        gains = scores[:, BEGIN:].max(axis=1) - scores[:, OUTSIDE] + self.most_gain > 0
        ends = np.cumsum([len(words) for _, words in lines])
        for n in np.unique(np.searchsorted(ends, np.flatnonzero(gains), side="right")).tolist():
            line, words = lines[n]
            tags = [*self.path(scores[ends[n] - len(words) : ends[n]]), OUTSIDE]
            if not any(tags):
                continue
            matches, first = list(WORD.finditer(line)), None
            for at, tag in enumerate(tags):
                if tag != INSIDE and first is not None:
                    yield starts[n] + matches[first].start(), starts[n] + matches[at - 1].end()
                    first = None
                if tag == BEGIN:
                    first = at


def training_tags(line: str) -> tuple[list[str], list[int]]:
    """The words of a line, tagged by what the fixed patterns find in it."""
    spans = pattern_spans(line)
    words, tags, last = [], [], None
    for m in WORD.finditer(line):
        cover = next((s for s in spans if s[0] < m.end() and s[2] > m.start()), None)
        words.append(m[0])
        tags.append(OUTSIDE if cover is None else INSIDE if cover == last else BEGIN)
        last = cover
    return words, tags


def fit_tagger(lines: list[str], rounds: int = 60, penalty: float = 2e-4) -> Tagger:
    """Maximise the likelihood of the training tags, by gradient steps over all lines at once."""
    sequences = []
    for line in lines:
        words, tags = training_tags(line)
        # Without a secret, the longest word says most of what is none: addresses, links, names.
        longest = max(range(len(words)), key=lambda at: len(words[at]), default=0)
        secret = next((at for at, tag in enumerate(tags) if tag), longest)
        low = max(0, secret - WINDOW // 2)
        of_line = line_feature(line)
        rows = [(word_features(words, at, of_line), tags[at]) for at in range(low, min(len(words), low + WINDOW))]
        if rows:
            sequences.append(rows)
    seen = Counter(f for rows in sequences for features, _ in rows for f in features)
    number = {name: at + 1 for at, name in enumerate(sorted(f for f, n in seen.items() if n >= 5))}
    n_features = len(word_features([""], 0, ""))
    used = np.zeros((len(sequences), WINDOW, n_features), np.int64)
    truth = np.zeros((len(sequences), WINDOW), np.int64)
    real = np.zeros((len(sequences), WINDOW), bool)
    for s, rows in enumerate(sequences):
        for at, (features, tag) in enumerate(rows):
            used[s, at, : len(features)] = [number.get(f, 0) for f in features]
            truth[s, at], real[s, at] = tag, True

    weights, moves = np.zeros((len(number) + 1, 3)), np.zeros((3, 3))
    forbidden = np.zeros((3, 3))
    forbidden[OUTSIDE, INSIDE] = -np.inf  # a secret begins before it goes on
    memory = [np.full_like(weights, 1e-8), np.full_like(moves, 1e-8)]
    both = real[:, 1:, None, None] & real[:, :-1, None, None]
    for _ in range(rounds):
        slopes = _likelihood_slopes(weights, moves + forbidden, used, truth, real, both)
        for value, slope, squares, step in zip((weights, moves), slopes, memory, (0.5, 0.5), strict=True):
            slope -= penalty * value
            squares += slope**2
            value += step * slope / np.sqrt(squares)
        weights[0] = 0
    return Tagger({name: weights[at] for name, at in number.items()}, moves + forbidden)


def _likelihood_slopes(weights, moves, used, truth, real, both) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean log-likelihood by the weights and the moves (forward-backward)."""
    n, length = truth.shape
    emission = np.where(real[:, :, None], weights[used].sum(axis=2), 0.0)
    start = np.array([0.0, 0.0, -np.inf])
    step = np.where(real[:, 1:, None, None], moves, np.where(np.eye(3, dtype=bool), 0.0, -np.inf))
    forward, backward = np.empty((n, length, 3)), np.zeros((n, length, 3))
    forward[:, 0] = emission[:, 0] + start
    with np.errstate(divide="ignore"):
        for at in range(1, length):
            paths = forward[:, at - 1, :, None] + step[:, at - 1]
            forward[:, at] = np.logaddexp.reduce(paths, axis=1) + emission[:, at]
        for at in range(length - 2, -1, -1):
            paths = step[:, at] + (emission[:, at + 1] + backward[:, at + 1])[:, None, :]
            backward[:, at] = np.logaddexp.reduce(paths, axis=2)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
    surplus = (np.eye(3)[truth] - np.exp(forward + backward - total)) * real[:, :, None]
    by_weight = np.zeros_like(weights)
    for column in range(used.shape[2]):
        np.add.at(by_weight, used[:, :, column].ravel(), surplus.reshape(-1, 3))
    pairs = np.exp(
        forward[:, :-1, :, None] + step + (emission + backward)[:, 1:, None, :] - total[..., None]
    )
    true_pairs = np.eye(3)[truth[:, :-1]][..., :, None] * np.eye(3)[truth[:, 1:]][..., None, :]
    return by_weight / n, ((true_pairs - pairs) * both).sum(axis=(0, 1)) / n


def distinct_sample(lines: DataFrame, conditions: list[Column], size: int) -> list[str]:
    """At most ``size`` distinct lines that meet each condition, chosen by hash.

    Counts of the distinct lines give a range of hashes that holds about twice
    as many as wanted, so only few lines are shuffled to drop copies.
    """
    counts = lines.agg(*(F.approx_count_distinct(F.when(c, F.col("line"))) for c in conditions)).first()
    sample = []
    for condition, count in zip(conditions, counts, strict=True):
        share = min(1.0, (2 * size + 100) / max(1, count))
        last = min(2**63 - 1, int(share * 2**64) - 2**63)
        near = lines.where(F.xxhash64("line") <= F.lit(last)).where(condition).distinct()
        sample += [row.line for row in near.orderBy(F.xxhash64("line"), "line").limit(size).collect()]
    return sample


def learn_tagger(frame: DataFrame, text: str = "text") -> Tagger:
    """A tagger from at most SAMPLE_LINES distinct lines of a corpus, chosen by hash.

    Half of them hold something that the patterns could match, the others do
    not. Without any line the tagger tags nothing.
    """
    lines = frame.select(F.explode(F.split(text_or_empty(text), "\n")).alias("line")).where("line <> ''")
    likely = F.col("line").rlike(r"(?i)(passw|secret|token|api_?key)\w*[\"']? *[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")
    return fit_tagger(distinct_sample(lines, [likely, ~likely], SAMPLE_LINES // 2))


def find_secrets(frame: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Add ``secrets``: kind, start and end (characters, end exclusive) of every secret.

    They are sorted by start, then by kind as listed in KINDS. What the tagger
    finds is added where no pattern matches. Whole texts are searched; a null or
    empty text has none. An existing ``secrets`` column is replaced.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def spans(text: str) -> list[dict[str, str | int]]:
        found = pattern_spans(text)
        tagged = [
            (start, KINDS.index("tagged"), end)
            for start, end in tagger.spans(text)
            if not any(s[0] < end and s[2] > start for s in found)
        ]
        return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(found + tagged)]

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([spans(x.as_py()) for x in texts], pa.list_(span))

    return frame.withColumn("secrets", search.asNondeterministic()(text_or_empty(text)))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of those spans, and all spans."""
    documents = read_table(spark, tables, "documents").select("doc_id", "text")
    found = find_secrets(documents, learn_tagger(documents)).drop("text")
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = joined.format("filter(secrets, s -> s.kind <> 'tagged')")
    counts = [
        F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind in ("assign", "access", "hex")
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(base), 256).alias("base_sha256"),
        F.expr(joined.format("secrets")).alias("spans"),
    )
