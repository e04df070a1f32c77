"""Quality rules: a linear-chain conditional random field labels lines as content or boilerplate.

Base rules count words, symbols, repeated lines and repeated word windows.  A
document that passes them is kept if Viterbi decoding marks at least half of
its line characters as content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limnoflow.llm.texts import slices, whole_text

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
N_FEATURES = 10
#: Lines that training looks at together.
RUN = 32
RESULT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_lines long, content_share double"
)


@dataclass
class LineModel:
    """Scores of boilerplate against content: one weight per line feature, and one per change of label."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(N_FEATURES))
    changes: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))


def line_features(lines: list[bytes]) -> tuple[list[list[float]], list[int]]:
    """Features and lengths of the lines that hold a word, in order."""
    rows, sizes, seen = [], [], set()
    for line in lines:
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        share = lambda chars: (size - len(line.translate(None, chars))) / size
        rows.append(
            [
                1.0, math.log1p(n) / 5, share(SYMBOLS) * 5, line.count(b"|") / n, share(UPPER) * 2, share(DIGITS) * 2,
                line.count(b"!") / n, float(line in seen), len(set(words)) / n, min(size / n / 20, 2.0),
            ]
        )
        sizes.append(size)
        seen.add(line)
    return rows, sizes


def fit_lines(documents: list[np.ndarray], boilerplate: np.ndarray, steps: int = 80, run: int = RUN) -> LineModel:
    """Maximum-likelihood weights of the chain; every line carries its document's label.

    Long documents are cut into runs of ``run`` lines.  The gradient is the
    difference between observed and expected features (forward-backward over
    all runs at once).  Without documents all weights are 0.
    """
    runs = [(x[k : k + run], y) for x, y in zip(documents, boilerplate, strict=True) for k in range(0, len(x), run)]
    if not runs:
        return LineModel()
    x = np.zeros((len(runs), run, N_FEATURES))
    real = np.zeros((len(runs), run))
    for k, (rows, _) in enumerate(runs):
        x[k, : len(rows)], real[k, : len(rows)] = rows, 1
    y = np.array([label for _, label in runs], int)
    pairs = real[:, 1:]
    observed_w = np.einsum("rlf,rl,r->f", x, real, y)
    observed_c = np.zeros((2, 2))
    np.add.at(observed_c, (y, y), pairs.sum(1))
    params, m, v = np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4), np.zeros(N_FEATURES + 4)
    for step in range(1, steps + 1):
        emit = np.zeros((len(runs), run, 2))
        emit[..., 1] = x @ params[:N_FEATURES]
        change = params[N_FEATURES:].reshape(2, 2)
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for k in range(1, run):
            moved = np.logaddexp.reduce(ahead[:, k - 1, :, None] + change, axis=1) + emit[:, k]
            ahead[:, k] = np.where(real[:, k, None] > 0, moved, ahead[:, k - 1])
        for k in range(run - 2, -1, -1):
            moved = np.logaddexp.reduce(change + (emit[:, k + 1] + back[:, k + 1])[:, None, :], axis=2)
            back[:, k] = np.where(real[:, k + 1, None] > 0, moved, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        one = np.exp(ahead + back - total[:, None, None])[..., 1] * real
        both = np.exp(
            ahead[:, :-1, :, None] + change + (emit[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None]
        )
        gradient = np.concatenate(
            [observed_w - np.einsum("rlf,rl->f", x, one), (observed_c - np.einsum("rlij,rl->ij", both, pairs)).ravel()]
        ) / real.sum() - 1e-4 * params
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient**2
        params = params + 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return LineModel(params[:N_FEATURES], params[N_FEATURES:].reshape(2, 2))


def decode_lines(scores: list[float], changes: list[list[float]]) -> list[int]:
    """The best label sequence (Viterbi): 1 for boilerplate, 0 for content; ties go to content."""
    (stay0, to1), (to0, stay1) = changes
    a, b, came = 0.0, scores[0], []
    for score in scores[1:]:
        from0 = (b + to0 > a + stay0, b + stay1 > a + to1)
        a, b = max(a + stay0, b + to0), max(a + to1, b + stay1) + score
        came.append(from0)
    labels = [int(b > a)]
    for step in reversed(came):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(words[k:] for k in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    covered, end = 0, 0
    for k, w in enumerate(windows):
        if w in twice:
            covered += k + size - max(k, end)
            end = k + size
    return covered


def measure(text: str, model: LineModel, changes: list[list[float]], min_share: float) -> tuple:
    """One row of ``RESULT`` for a text."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    seen, copies = set(), 0
    for line in lines:
        if line in seen:
            copies += bool(line.strip())
        seen.add(line)
    n, repeats = len(words), repeated_words(words)
    failed = n < 10 or 100 * repeats > 20 * n
    rows, sizes = line_features(lines)
    share = 1.0
    if rows:
        labels = decode_lines((np.array(rows) @ model.weights).tolist(), changes)
        share = sum(s for s, label in zip(sizes, labels, strict=True) if not label) / sum(sizes)
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return n, chars, symbols, copies, repeats, failed, not failed and share >= min_share, len(rows), share


def spread_runs(rows: list[list[float]], limit: int, run: int = RUN) -> list[list[float]]:
    """All lines, or ``limit`` runs of ``run`` lines spread evenly from the first to the last."""
    if len(rows) <= limit * run:
        return rows
    last = -(-len(rows) // run) - 1
    starts = [k * last // (limit - 1) * run for k in range(limit)]
    return [row for at in starts for row in rows[at : at + run]]


def train_line_model(docs: DataFrame, labels: DataFrame, per_class: int = 1_500, runs: int = 10) -> LineModel:
    """Fit the chain on at most ``per_class`` good and as many bad labelled documents.

    The sample is the labels with the smallest hash of doc_id, so it does not
    change between runs.  Of a document with more than ``runs`` runs of RUN
    lines, that many are learned from, spread over all of it (at least 2).
    Only line features come to the driver.
    """
    picked = None
    for quality in (0, 1):
        some = (
            labels.where(F.col("quality") == quality).where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").alias("labelled"), F.lit(1 - quality).alias("bad"))
            .dropDuplicates(["labelled"]).orderBy(F.xxhash64("labelled"), "labelled").limit(per_class)
        )
        picked = some if picked is None else picked.union(some)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        rows = (spread_runs(line_features(raw.split(b"\n"))[0], runs) for part in slices(texts) for raw in part.cast(pa.binary()).to_pylist())
        return pa.array([[v for row in r for v in row] for r in rows], pa.list_(pa.float64()))

    sample = (
        docs.select(F.col("doc_id").alias("labelled"), whole_text().alias("text")).join(F.broadcast(picked), "labelled")
        .select("bad", features("text").alias("x")).where(F.size("x") > 0).toPandas()
    )
    return fit_lines([np.array(x).reshape(-1, N_FEATURES) for x in sample["x"]], sample["bad"].to_numpy(int))


def quality_rules(docs: DataFrame, model: LineModel, min_share: float = 0.5, name: str = "quality") -> DataFrame:
    """Add a struct column ``name`` with the counts and verdict of every document; other columns stay.

    A null or empty text has no words and fails the base rules.  Repeated rows
    are judged alike, each on its own.
    """
    changes = model.changes.tolist()

    kinds = {"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
    fields = [column.split() for column in RESULT.split(", ")]

    @F.arrow_udf(RESULT)
    def judge(texts: pa.Array) -> pa.Array:
        rows = [measure(t, model, changes, min_share) for part in slices(texts) for t in part.to_pylist()]
        columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
        return pa.StructArray.from_arrays(
            [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields]
        )

    return docs.select("*", judge.asNondeterministic()(whole_text()).alias(name))
