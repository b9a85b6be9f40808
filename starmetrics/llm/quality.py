"""A document filter trained by co-training two views.

One classifier sees the content of a text (how often each byte occurs, and words
that tell good from bad documents), the other how its page is made up (language,
source, length, kinds of characters, lines and how far they repeat). Over a few
rounds each view labels the documents it is sure about for the other; a view that
is not right often enough on held-back labels teaches nothing. Both are then
calibrated on the held-back labels and combined into one probability.

The first fit uses a bounded sample of labelled documents. What the views teach each
other comes from all other documents: their share in the slope of the other
view's loss is summed in Spark, so only one row per coefficient comes back.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import own_column, read_table, slices
from starmetrics.operators.materialize import materialize

#: Labelled documents used for fitting, at most.
LABELLED_ROWS = 8_000
ROUNDS = 3
#: Weights tried for all documents labelled by the other view together, against that of the labelled ones.
TAUGHT_WEIGHTS = (0.3, 0.1, 0.03, 0.01)
#: Words in the text view, at most.
WORDS = 500
#: Share of right answers on held-back labels that makes a view's answers worth sharing.
SURE = 0.97
#: Probability of being bad from which a document is rejected; below a half, as a toxic document kept does more harm than a good one lost.
REJECT = 0.3

_BLANKED = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


_KINDS = np.zeros((256, 7), np.float32)
for _byte in range(256):
    _char = chr(_byte)
    _tests = (_byte >= 128, _char.isdigit(), _char.isupper(), _char.islower(), _char == "\n", _char.isspace(), True)
    _KINDS[_byte, _tests.index(True)] = 1


def _page_traits(text: str | None) -> np.ndarray:
    """Shares of the kinds of characters, number and repetition of lines and words, mean word length; each also squared."""
    data = (text or "").encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines, words = data.split(b"\n"), data.split()
    shape = [math.log1p(len(lines)) / 2, len(set(lines)) / len(lines), math.log1p(len(data) / max(len(words), 1)), len(set(words)) / max(len(words), 1)]
    traits = np.append(np.sqrt(counts @ _KINDS / max(len(data), 1)) * 3, shape)
    return np.append(traits, traits**2)


#: Numbers that ``_page_traits`` gives.
TRAITS = len(_page_traits(""))


def _words(data: bytes) -> set[bytes]:
    """The words of a text, and their first four and five bytes, which compounds share."""
    words = set(data.lower().translate(_BLANKED).split())
    return words | {b"4" + word[:4] for word in words} | {b"5" + word[:5] for word in words}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _derivatives(x: np.ndarray, y: np.ndarray, beta: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log-likelihood less its ridge penalty; the last column of ``x`` is the intercept's."""
    penalty = np.append(np.full(x.shape[1] - 1, ridge), 1e-6)
    p = _sigmoid(x @ beta)
    scaled = x * np.sqrt(np.maximum(p * (1 - p), 1e-6)).astype(x.dtype)[:, None]
    return x.T @ (y - p) - penalty * beta, (scaled.T @ scaled).astype(float) + np.diag(penalty)


def _with_intercept(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), x.dtype)])


def fit_logistic(
    x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12, start: np.ndarray | None = None, taught: np.ndarray | None = None, weight: float = 0.0
) -> np.ndarray:
    """Coefficients (the last one is the intercept) of a ridge logistic regression, by Newton steps.

    ``taught`` is the mean slope, at ``start``, of further documents that count
    ``weight`` times as much as all rows of ``x``. No logistic loss is curved more than
    a quarter of the squared inputs; with that bound, measured on ``x``, a step
    never overshoots what those documents support.
    """
    x = _with_intercept(x)
    beta = np.zeros(x.shape[1]) if start is None else start.copy()
    bound = 0 if taught is None else weight / 4 * (x.T @ x).astype(float)
    for _ in range(steps):
        slope, curve = _derivatives(x, y, beta, ridge)
        if taught is not None:
            slope, curve = slope + weight * len(x) * taught - bound @ (beta - start), curve + bound
        step = np.linalg.solve(curve, slope)
        beta += step
        if np.abs(step).max() < 1e-4:
            break
    return beta


def _logits(x: np.ndarray, beta: np.ndarray) -> np.ndarray:
    return x @ beta[:-1] + beta[-1]


def _both(views: list[np.ndarray], betas: list[np.ndarray]) -> np.ndarray:
    """What both views say, and the graver of the two: a document is bad if either its content or its page is."""
    said = np.clip(np.stack([_logits(x, beta) for x, beta in zip(views, betas)], 1), -20, 20)
    return np.hstack([said, said.max(1, keepdims=True)])


def log_loss(logits: np.ndarray, bad: np.ndarray) -> float:
    """Mean surprise (in nats) at the labels."""
    return float(np.logaddexp(0, np.where(bad, -logits, logits)).mean())


@dataclass
class QualityModel:
    """Both views, and how they are combined into the probability of a bad document."""

    words: dict[bytes, int] = field(default_factory=dict)
    categories: dict[tuple[str, str | None], int] = field(default_factory=dict)
    betas: list[np.ndarray] = field(default_factory=list)
    blend: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def text_view(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), 256 + len(self.words)), np.float32)
        for row, text in enumerate(texts):
            data = (text or "").encode()
            if data:
                out[row, :256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)) * 10
            for word in self.words.keys() & _words(data):
                out[row, 256 + self.words[word]] = 1
        return out

    def page_view(self, texts, lang, source, size) -> np.ndarray:
        out = np.zeros((len(lang), len(self.categories) + 2 + TRAITS))
        for row, (text, a, b, n) in enumerate(zip(texts, lang, source, size)):
            for key in (("lang", a), ("source", b)):
                if key in self.categories:
                    out[row, self.categories[key]] = 1
            known = n is not None and n == n
            out[row, len(self.categories) :] = (math.log1p(max(n, 0)) / 5 if known else 0, not known, *_page_traits(text))
        return out

    def views(self, rows: pd.DataFrame) -> list[np.ndarray]:
        """Both views of ``rows`` with ``text``, ``lang``, ``source`` and ``size``."""
        return [self.text_view(rows["text"]), self.page_view(rows["text"], rows["lang"], rows["source"], rows["size"])]

    def bad_probability(self, rows: pd.DataFrame) -> np.ndarray:
        if not self.betas:
            return _sigmoid(np.full(len(rows), self.blend[-1]))
        return _sigmoid(_logits(_both(self.views(rows), self.betas), self.blend))


def telling_words(texts, bad: np.ndarray, limit: int = WORDS) -> dict[bytes, int]:
    """Words whose share of documents differs most surely between bad and good ones."""
    # Most words come once or twice; a table of hashes tells which ones are worth counting by name.
    table = np.zeros(1 << 22, np.int32)
    places = lambda words: np.fromiter(map(hash, words), np.int64, len(words)) & (len(table) - 1)
    for text in texts:
        np.add.at(table, places(_words((text or "").encode())), 1)
    seen = [Counter(), Counter()]
    for text, label in zip(texts, bad):
        words = list(_words((text or "").encode()))
        seen[int(label)].update(words[i] for i in np.flatnonzero(table[places(words)] >= 5))
    share, scores = bad.mean(), {}
    for word in seen[0].keys() | seen[1].keys():
        a, b = seen[0][word], seen[1][word]
        if a + b >= 5:  # log-likelihood ratio against the share of bad documents as a whole
            score = a * math.log(max(a, 1) / (a + b) / (1 - share)) + b * math.log(max(b, 1) / (a + b) / share)
            if score >= 6:
                scores[word] = score
    best = sorted(scores, key=lambda w: (-scores[w], w))[:limit]
    return {word: i for i, word in enumerate(best)}


def lessons(pool: DataFrame, model: QualityModel, cuts: list[dict[bool, float]]) -> list[tuple[np.ndarray, float]]:
    """For each view, the slope that documents labelled by the other view add to its likelihood, and their number.

    ``cuts`` holds, per view and label, the logit from which a view is sure.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros(len(beta) + 1) for beta in model.betas]
        for batch in slices(batches):
            views = model.views(batch.to_pandas())
            logits = [_logits(x, beta) for x, beta in zip(views, model.betas)]
            for view, x in enumerate(views):
                other = logits[1 - view]
                bad = other >= cuts[1 - view][True]
                sure = bad | (-other >= cuts[1 - view][False])
                error = bad[sure] - _sigmoid(logits[view][sure])
                sums[view] += [*(error @ x[sure]), error.sum(), sure.sum()]
        for view, values in enumerate(sums):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), view, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["view", "place", "value"]
            )

    summed = pool.mapInArrow(learn, "view int, place int, value double").groupBy("view", "place").agg(F.sum("value").alias("value")).toPandas()
    found = [np.zeros(len(beta) + 1) for beta in model.betas]
    for view, values in summed.groupby("view"):
        found[view][values["place"]] = values["value"]
    return [(values[:-1], values[-1]) for values in found]


def sure_from(logits: np.ndarray, bad: np.ndarray) -> dict[bool, float]:
    """For each label, the logit of the surest tenth of the held-back rows; infinite if those are not right often enough."""
    cuts = {}
    for label, side in ((True, 1), (False, -1)):
        cut = max(np.quantile(side * logits, 0.9), 2.0)
        as_sure = side * logits >= cut
        cuts[label] = cut if as_sure.sum() >= 20 and (bad[as_sure] == label).mean() >= SURE else np.inf
    return cuts


def learned(x: np.ndarray, y: np.ndarray, beta: np.ndarray, slope: np.ndarray, n: float, loss: Callable[[np.ndarray], float]) -> np.ndarray:
    """Coefficients after a lesson of ``n`` documents, with the weight that suits held-back labels best; ``beta`` itself if none does."""
    if not n:
        return beta
    tried = [fit_logistic(x, y, start=beta, taught=slope / n, weight=weight * min(1.0, n / len(x))) for weight in TAUGHT_WEIGHTS]
    return min([beta, *tried], key=loss)


def co_train(labelled: pd.DataFrame, pool: DataFrame, rounds: int = ROUNDS) -> QualityModel:
    """Fit both views on ``labelled`` (with a boolean ``bad``), then let them teach each other on all of ``pool``.

    Every fifth labelled row is held back for calibration. Labels of one kind
    alone, or none, give a model that rejects nothing or, if all are bad, everything.
    """
    bad = labelled["bad"].to_numpy(bool)
    if bad.all() or not bad.any():
        return QualityModel(blend=np.array([0, 0, 0, 10.0 if len(bad) and bad.all() else -10.0]))
    back = np.arange(len(bad)) % 5 == 4
    if bad[back].all() or not bad[back].any():
        back = np.ones(len(bad), bool)
    fit = ~back if not back.all() else back
    categories = [(name, value) for name in ("lang", "source") for value, n in labelled[name].value_counts().items() if n >= 20]
    model = QualityModel(telling_words(labelled["text"][fit], bad[fit]), {key: i for i, key in enumerate(categories)})
    known = model.views(labelled)
    model.betas = [fit_logistic(x[fit], bad[fit]) for x in known]
    for _ in range(rounds):
        cuts = [sure_from(_logits(x[back], beta), bad[back]) for x, beta in zip(known, model.betas)]
        if np.isinf([cut for view in cuts for cut in view.values()]).all():
            break
        before = model.betas
        model.betas = [
            learned(x[fit], bad[fit], beta, slope, n, lambda b, x=x: log_loss(_logits(x[back], b), bad[back]))
            for x, beta, (slope, n) in zip(known, before, lessons(pool, model, cuts))
        ]
        if all(new is old for new, old in zip(model.betas, before)):
            break
    model.blend = fit_logistic(_both([x[back] for x in known], model.betas), bad[back], ridge=0.1)
    return model


def _fields(docs: DataFrame) -> list:
    return [own_column(docs, "text"), own_column(docs, "lang"), own_column(docs, "source"), own_column(docs, "n_chars").cast("double").alias("size")]


def train_filter(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Fit the filter on documents with labels; a document is bad if of low quality or toxic.

    The sample of ``labelled_rows`` is drawn by a hash of the id. Of several labels
    for an id the worst counts; null labels are ignored.
    """
    bad = F.max(((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)))
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("label_id")).agg(bad.alias("bad")).filter("bad is not null")
    order = F.xxhash64(own_column(docs, "doc_id"))
    rows = docs.select(own_column(docs, "doc_id").alias("doc_id"), *_fields(docs), order.alias("_order"))
    # Only ids are sorted; the texts of the chosen few are fetched afterwards.
    ids = rows.select("doc_id", "_order").join(marks, F.col("doc_id") == F.col("label_id"))
    chosen = materialize(ids.orderBy("_order", "doc_id").limit(labelled_rows).select(F.col("doc_id").alias("chosen_id"), "bad").distinct())
    is_chosen = F.col("doc_id") == F.col("chosen_id")
    sample = rows.join(F.broadcast(chosen), is_chosen).select("_order", "text", "lang", "source", "size", "bad").toPandas()
    sample = sample.sort_values(["_order", "size"], kind="stable").reset_index(drop=True)
    return co_train(sample, rows.join(F.broadcast(chosen), is_chosen, "left_anti").select("text", "lang", "source", "size"))


def bad_probability(docs: DataFrame, model: QualityModel):
    """A column with each document's probability of being bad; nulls count as empty or unknown."""

    def score(text: pd.Series, lang: pd.Series, source: pd.Series, size: pd.Series) -> pd.Series:
        rows = pd.DataFrame({"text": text, "lang": lang, "source": source, "size": size})
        return pd.Series(np.concatenate([np.zeros(0), *(model.bad_probability(rows[i : i + 1000]) for i in range(0, len(rows), 1000))]))

    return F.pandas_udf(score, "double")(*_fields(docs))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per input row ``doc_id``, ``quality_score`` (1: surely good) and ``kept``."""
    model = train_filter(docs, labels)
    scored = docs.select(own_column(docs, "doc_id").alias("doc_id"), (1 - bad_probability(docs, model)).alias("quality_score"))
    return scored.withColumn("kept", F.col("quality_score") > 1 - REJECT)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the filter accepts, with all their columns."""
    return docs.filter(bad_probability(docs, train_filter(docs, labels)) < REJECT)


def score_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
