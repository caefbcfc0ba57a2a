"""Scoring texts for toxicity with a small convolutional network.

Every word has a vector, found by hashing the word and its stem. Filters of
several widths slide over the words of the whole text, each keeps its highest
response anywhere in it, and a logistic layer weighs those. The network is
trained here, in numpy. What counts as toxic is calibrated per language, as
the same response may mean more in one language than in another; the language
is read off the text's function words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.arrays import Words, text_pieces
from hireflow.llm.language import held_out
from hireflow.llm.text import table

# Frequent function words that tell languages apart; other texts share one threshold.
FUNCTION_WORDS = {
    "de": "der die das und ist nicht mit von den ein eine zu",
    "en": "the and of is that with for are this was by it",
    "es": "el los las y que por con una del se para su",
    "fr": "le les et des est que dans pour une du sur pas",
    "it": "il gli di che per con una della sono non nel",
    "nl": "de het een en van niet met voor zijn op aan",
    "pt": "o os e que do da em um uma com para não",
}
BUCKETS, SIZE, FILTERS, WIDTHS, STEM_BYTES = 1 << 15, 16, 12, (1, 2, 3), 6
_PAD = BUCKETS  # the row of zeros after each text


class Tokens:
    """Rows of the word and stem tables for each word, texts separated by padding."""

    def __init__(self, texts: list[bytes]):
        words = Words(texts, STEM_BYTES)
        counts = np.diff(words.doc_starts)
        gap = max(WIDTHS)
        self.starts = words.doc_starts[:-1] + gap * np.arange(len(texts))
        self.ends = self.starts + counts + gap
        at = np.arange(len(words.hashes)) + gap * np.repeat(np.arange(len(texts)), counts)
        self.words = np.full(len(words.hashes) + gap * len(texts), _PAD)
        self.stems = self.words.copy()
        self.words[at] = words.hashes >> np.uint64(49)
        self.stems[at] = words.stems >> np.uint64(49)
        self.hashes, self.doc_starts = words.hashes, words.doc_starts


class LanguageGroups:
    """Tells texts apart by which language's function words they use most."""

    def __init__(self):
        hashes = [Words([text.encode()]).hashes for text in FUNCTION_WORDS.values()]
        self.known = np.unique(np.concatenate(hashes))
        self.votes = np.stack([np.isin(self.known, h) for h in hashes], 1).astype(np.float64)

    def of(self, tokens: Tokens) -> np.ndarray:
        """A group number per text; the last group is 'none of them'."""
        at = np.minimum(np.searchsorted(self.known, tokens.hashes), len(self.known) - 1)
        hits = np.flatnonzero(self.known[at] == tokens.hashes)
        doc = np.searchsorted(tokens.doc_starts, hits, side="right") - 1
        counts = np.zeros((len(tokens.starts), len(FUNCTION_WORDS)))
        np.add.at(counts, doc, self.votes[at[hits]])
        return np.where(counts.any(1), counts.argmax(1), len(FUNCTION_WORDS))


def _new_parameters(rng: np.random.Generator) -> dict[str, np.ndarray]:
    tables = {name: rng.normal(0, 0.1, (BUCKETS + 1, SIZE)).astype(np.float32) for name in ("words", "stems")}
    for rows in tables.values():
        rows[_PAD] = 0
    filters = {f"filters{w}": rng.normal(0, 0.3 / np.sqrt(w), (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    return tables | filters | {"weights": rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
                               "bias": np.zeros(1, np.float32)}


@dataclass
class ToxicityModel:
    parameters: dict[str, np.ndarray]
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, tokens: Tokens) -> tuple[np.ndarray, list[np.ndarray]]:
        """Vectors of all words, and for each width the filters' responses at each word."""
        p = self.parameters
        x = p["words"][tokens.words] + p["stems"][tokens.stems]
        found = []
        for w in WIDTHS:
            z = x @ p[f"filters{w}"][0]
            for offset in range(1, w):
                z[:-offset] += x[offset:] @ p[f"filters{w}"][offset]
            found.append(z)
        return x, found

    def logits(self, tokens: Tokens) -> np.ndarray:
        pooled = np.hstack([np.maximum.reduceat(z, tokens.starts) for z in self.responses(tokens)[1]])
        return np.maximum(pooled, 0) @ self.parameters["weights"] + self.parameters["bias"][0]

    def scores(self, texts: list[bytes], groups: LanguageGroups) -> np.ndarray:
        """0 to 1 per text; 0.5 is the threshold of the text's language."""
        tokens = Tokens(texts)
        return 1 / (1 + np.exp(np.clip(self.thresholds[groups.of(tokens)] - self.logits(tokens), -50, 50)))


def _step(model: ToxicityModel, sums: dict[str, np.ndarray], texts: list[bytes], toxic: np.ndarray, rate: float) -> None:
    """One step of gradient descent (Adagrad) on a few texts; only each filter's best place learns."""
    p, tokens = model.parameters, Tokens(texts)
    x, found = model.responses(tokens)
    best = [np.stack([s + z[s:e].argmax(0) for s, e in zip(tokens.starts, tokens.ends, strict=True)]) for z in found]
    pooled = np.hstack([np.take_along_axis(z, at, 0) for z, at in zip(found, best, strict=True)])
    active = np.maximum(pooled, 0)
    error = (1 / (1 + np.exp(-np.clip(active @ p["weights"] + p["bias"][0], -50, 50))) - toxic) / len(texts)
    inner = (error[:, None] * p["weights"] * (pooled > 0)).astype(np.float32)
    steps = {"weights": active.T @ error + 1e-4 * p["weights"], "bias": error.sum(keepdims=True)}
    touched: dict[str, list] = {"words": [], "stems": []}
    for i, w in enumerate(WIDTHS):
        own = inner[:, i * FILTERS:(i + 1) * FILTERS]
        at = np.minimum(best[i][None] + np.arange(w)[:, None, None], len(x) - 1)
        steps[f"filters{w}"] = np.einsum("odfk,df->okf", x[at], own) + 1e-4 * p[f"filters{w}"]
        back = np.einsum("okf,df->odfk", p[f"filters{w}"], own).reshape(-1, SIZE)
        for name, rows in (("words", tokens.words), ("stems", tokens.stems)):
            touched[name].append((rows[at].ravel(), back))
    for name, step in steps.items():
        sums[name] += step ** 2
        p[name] -= rate * step / np.sqrt(sums[name] + 1e-8)
    for name, pairs in touched.items():
        rows, inverse = np.unique(np.concatenate([r for r, _ in pairs]), return_inverse=True)
        step = np.zeros((len(rows), SIZE), np.float32)
        np.add.at(step, inverse, np.concatenate([b for _, b in pairs]))
        step[rows == _PAD] = 0
        sums[name][rows] += step ** 2
        p[name][rows] -= rate * step / np.sqrt(sums[name][rows] + 1e-8)


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The cut that calls the fewest texts wrongly, in the middle of its gap; +-inf are left out."""
    order = np.argsort(-logits, kind="stable")
    wrong = toxic.sum() + np.concatenate(([0], np.cumsum(1 - 2 * toxic[order])))
    edges = np.concatenate(([logits[order[0]] + 2], logits[order], [logits[order[-1]] - 2]))
    cuts = (edges[:-1] + edges[1:]) / 2
    return float(cuts[np.flatnonzero(wrong == wrong.min())[0]])


def fit(texts: list[bytes], toxic: np.ndarray, rounds: int = 6, batch: int = 32, rate: float = 0.05,
        least_per_language: int = 40) -> ToxicityModel:
    """Trains on four fifths of the texts and sets thresholds on the rest.

    A language group with fewer than `least_per_language` texts there uses the
    threshold of all languages together.
    """
    rng = np.random.default_rng(11)
    model = ToxicityModel(_new_parameters(rng))
    sums = {name: np.zeros_like(value) for name, value in model.parameters.items()}
    order = rng.permutation(len(texts))
    held, learned = order[:len(texts) // 5], order[len(texts) // 5:]
    for _ in range(rounds):
        rng.shuffle(learned)
        for i in range(0, len(learned), batch):
            rows = learned[i:i + batch]
            _step(model, sums, [texts[r] for r in rows], toxic[rows], rate)
    if len(held):
        groups, logits, kinds = LanguageGroups(), [], []
        for i in range(0, len(held), 64):
            tokens = Tokens([texts[r] for r in held[i:i + 64]])
            logits.append(model.logits(tokens))
            kinds.append(groups.of(tokens))
        logits, kinds = np.concatenate(logits), np.concatenate(kinds)
        model.thresholds[:] = _threshold(logits, toxic[held])
        for kind in np.unique(kinds):
            own = kinds == kind
            if own.sum() >= least_per_language:
                model.thresholds[kind] = _threshold(logits[own], toxic[held][own])
    return model


def fit_in_task(spark: SparkSession, texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """`fit`, run by an executor.

    There numpy keeps to one thread; more only get in each other's way on matrices this small. It also spares the
    driver the memory, and the model doesn't depend on how many cores the driver has.
    """
    return spark.sparkContext.parallelize([0], 1).map(lambda _: fit(texts, toxic)).first()


def training_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> tuple[list[bytes], np.ndarray]:
    """About `sample_docs` labelled texts, as many toxic as other ones where there are enough."""
    marked = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    counts = {r["toxic"]: r["n"] for r in marked.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return [], np.zeros(0)
    share = F.when(F.col("toxic") == 1, sample_docs / 2 / counts[1]).otherwise(sample_docs / 2 / counts[0])
    chosen = marked.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # The sample is bounded, so it goes to the texts and not the texts to it.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (str(r["doc_id"]), r["text"] or "", r["toxic"]))
    return [(r["text"] or "").encode() for r in rows], np.array([r["toxic"] for r in rows], dtype=np.float32)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row of `docs` (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = LanguageGroups()
        for batch in batches:
            scores = [shared.value.scores(texts, groups) for _, texts in text_pieces(batch, "text", 1 << 19)]
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, sample_docs: int = 8000) -> DataFrame:
    """The rows of `docs` (doc_id, text and any other columns) that are not toxic, unchanged.

    Learns from those rows of `docs` that `labels` (doc_id, toxic) marks, as
    `toxicity` does; nothing is dropped if there is nothing to learn from.
    """
    texts, toxic = training_sample(docs, labels, sample_docs)
    if not len(toxic) or toxic.min() == toxic.max():
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(fit_in_task(docs.sparkSession, texts, toxic))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = LanguageGroups()
        for batch in batches:
            for first, texts in text_pieces(batch, "text", 1 << 19):
                yield batch.slice(first, len(texts)).filter(pa.array(shared.value.scores(texts, groups) < 0.5))

    return docs.mapInArrow(clean, docs.schema)


def toxicity(docs: DataFrame, training: DataFrame, labels: DataFrame, sample_docs: int = 8000) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs` (doc_id, text; other columns are ignored).

    Learns from at most about `sample_docs` texts of `training` (doc_id, text)
    that `labels` (doc_id, toxic: 0 or 1) marks; other values are ignored. The
    whole text is scored; NULL is empty text. Equal texts get equal scores. If
    the labels don't hold both kinds, every score is 0.
    """
    texts, toxic = training_sample(training, labels, sample_docs)
    if not len(toxic) or toxic.min() == toxic.max():
        found = docs.select("doc_id", F.lit(0.0).alias("score"))
    else:
        found = score(docs, fit_in_task(docs.sparkSession, texts, toxic))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of them."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    test = held_out(5, 0)
    return (toxicity(docs, docs.where(~test), labels.where(~test)).withColumn("held_out", test)
            .select("doc_id", "held_out", "score", "predicted"))
