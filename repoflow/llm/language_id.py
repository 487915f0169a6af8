"""Language identification in two steps: the family first, then one of its languages.

Linear support vector machines over the frequencies of byte trigrams decide both steps. One machine
for each family tells it from the others. Within the family, one machine for each pair of languages
votes, so that closely related languages are only ever held against each other.

The machines always choose one of the languages they know. Whether a text is like any of them at all is
a question of its own: its trigrams are weighed against the usual ones of each language and against chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repoflow.llm.columns import append_columns, held_out, slices, text_bytes
from repoflow.llm.folding import fold, ngram_buckets

UNKNOWN = "und"
BITS = 12
#: Frequencies are small numbers; this brings the length of a typical vector near 1.
SCALE = 12.0
#: Added to each trigram's share of a language, so that one never seen in training counts against it but
#: doesn't rule it out.
RARE = 1e-5

#: Families of common languages by their two-letter codes. Any other language is its own family.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "indic": ("hi", "bn", "mr", "ne", "ur", "pa", "gu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "uralic": ("fi", "et", "hu"),
    "semitic": ("ar", "he", "mt"),
}


@dataclass(frozen=True)
class LanguageModel:
    """Machines as rows of ``weights`` (the last column is the bias), first those of the families.

    ``usual`` has a row for each language, in the order of ``families``: for each trigram bucket, the log
    of how much more often the language uses it than chance would.
    """
    families: tuple[tuple[str, ...], ...]
    pairs: tuple[tuple[str, str], ...]
    weights: np.ndarray
    usual: np.ndarray


def frequencies(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of scaled trigram frequencies for each text."""
    buckets = ngram_buckets(fold(data), (3,), BITS)[0]
    out = np.zeros((len(ends) - 1, 1 << BITS), np.float32)
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
        if b - a > 2:  # a trigram may not reach into the next text
            out[i] = np.bincount(buckets[a:b - 2], minlength=1 << BITS)
    out[:, 0] = 0
    out *= SCALE / np.maximum(out.sum(axis=1, keepdims=True), 1)
    return out


def labelled_sample(docs: DataFrame, label: str, key: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label: those whose keys have the smallest hashes.

    The keys are ranked without reading the texts, and each task passes on at most ``most`` rows a
    label. Repeats of a chosen key all come along.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(key), key)
    chosen = (docs.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label)
              .withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= most)
              .select(key).distinct())
    return docs.where(F.col(label).isNotNull()).join(chosen, key, "left_semi")


def support_vector_machine(x: np.ndarray, y: np.ndarray, ridge: float = 0.02) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, for labels -1 and 1.

    Newton steps over the products of the rows: each solves for the rows inside the margin.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    products, share = x @ x.T, np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    own_ridge = ridge * 2 * share  # both labels weigh the same
    inside, alpha = np.ones(len(y), bool), np.zeros(len(y))
    for _ in range(30):
        alpha[:] = 0
        rows = np.flatnonzero(inside)
        alpha[rows] = np.linalg.solve(products[np.ix_(rows, rows)] + np.diag(own_ridge[rows]), y[rows])
        now = y * (products @ alpha) < 1
        if (now == inside).all() or not now.any():
            break
        inside = now
    return (alpha @ x).astype(np.float32)


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          most_per_language: int = 400, families: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Fit the machines on at most ``most_per_language`` documents of each language.

    Rows without a language or key are not used. Without any row left, the model knows no language
    and predicts ``und`` for every text.
    """
    family_of = {code: name for name, codes in (families or FAMILIES).items() for code in codes}

    def featured(batches):
        for batch in batches:
            data, ends = text_bytes(batch.column(0))
            for a, b in slices(ends):
                rows = frequencies(data[ends[a]:ends[b]], ends[a:b + 1] - ends[a])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in rows]), batch.column(1).slice(a, b - a)], ["x", "lang"])

    sample = labelled_sample(docs.select(F.col(text).alias("t"), F.col(lang).alias("l"), F.col(key).alias("k")),
                             "l", "k", most_per_language).select("t", "l")
    table = sample.mapInArrow(featured, "x binary, lang string").toArrow()
    y = np.array(table["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float32).reshape(-1, 1 << BITS)
    usable = x.any(axis=1)
    x, y = x[usable], y[usable]
    order = np.lexsort([x @ np.arange(1 << BITS), y.astype(str)])  # the same model for any row order
    x, y = x[order], y[order]
    groups: dict[str, list[str]] = {}
    for code in sorted(set(y)):
        groups.setdefault(family_of.get(code, code), []).append(code)
    names = sorted(groups)
    rows = []
    family = np.array([family_of.get(code, code) for code in y], object)
    # the family step needs no more rows of a family than the other step has of a language
    spread = np.concatenate([np.flatnonzero(family == f)[::max(1, len(groups[f]) // 2)] for f in names]) if names else []
    for name in names:
        target = np.where(family[spread] == name, 1.0, -1.0)
        rows.append(support_vector_machine(x[spread], target) if len(names) > 1 else np.zeros(x.shape[1] + 1, np.float32))
    pairs = [(a, b) for f in names for i, a in enumerate(groups[f]) for b in groups[f][i + 1:]]
    for a, b in pairs:
        both = np.flatnonzero((y == a) | (y == b))
        rows.append(support_vector_machine(x[both], np.where(y[both] == a, 1.0, -1.0)))
    weights = np.array(rows, np.float32).reshape(-1, (1 << BITS) + 1)
    shares = [x[y == code].mean(axis=0) / SCALE for f in names for code in groups[f]]
    usual = np.log((np.array(shares, np.float32).reshape(-1, 1 << BITS) + RARE) * (1 << BITS))
    return LanguageModel(tuple(tuple(groups[f]) for f in names), tuple(pairs), weights, usual)


def _likeness(model: LanguageModel, x: np.ndarray) -> np.ndarray:
    """The mean over each row's trigrams of their log odds against chance, in the language where it is highest."""
    if not len(model.usual):
        return np.zeros(len(x))
    return (x @ model.usual.T / SCALE).max(axis=1).astype(np.float64)


def _decide(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row of margins, and a score from 0 to 1."""
    steep = lambda m: 1 / (1 + np.exp(-np.clip(4 * m, -30, 30)))
    first = steep(margins[:, :len(model.families)])
    family = first.argmax(axis=1)
    sure = first.max(axis=1) / np.maximum(first.sum(axis=1), 1e-9)
    lang, score = np.full(len(margins), UNKNOWN, object), np.zeros(len(margins))
    for f, codes in enumerate(model.families):
        rows = np.flatnonzero(family == f)
        votes = np.zeros((len(rows), len(codes)))
        for k, (a, b) in enumerate(model.pairs, len(model.families)):
            if a in codes:
                won = steep(margins[rows, k])
                votes[:, codes.index(a)] += won
                votes[:, codes.index(b)] += 1 - won
        best = votes.argmax(axis=1)
        lang[rows] = np.array(codes, object)[best]
        score[rows] = sure[rows] * (votes.max(axis=1) / (len(codes) - 1) if len(codes) > 1 else 1)
    return lang, np.clip(score, 0, 1)


def predict(docs: DataFrame, model: LanguageModel, text: str = "text", prefix: str = "") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``likeness`` for every whole text.

    Columns of ``docs`` with these names are replaced, unless a ``prefix`` gives the new ones other names.

    The score says how clearly the language won against the others. The likeness is above 0 if the text's
    trigrams are likelier in some known language than by chance, and below 0 in gibberish and other languages.

    Null texts, and texts without any letter, are ``und`` with score 0. A text with letters but no
    trigram is judged by the machines' biases alone.
    """
    def start():
        def make(column: pa.Array) -> list:
            data, ends = text_bytes(column)
            langs, scores, likeness = [], [], []
            for a, b in slices(ends):
                own, own_ends = data[ends[a]:ends[b]], ends[a:b + 1] - ends[a]
                for i in range(0, b - a, 256):  # rows of frequencies are wide
                    e = own_ends[i:i + 257]
                    x = frequencies(own[e[0]:e[-1]], e - e[0])
                    lang, score = _decide(model, x @ model.weights[:, :-1].T + model.weights[:, -1])
                    for j in range(len(x)):
                        if not any(map(str.isalpha, column[a + i + j].as_py() or "")):
                            lang[j], score[j] = UNKNOWN, 0.0
                    langs.append(lang)
                    scores.append(score)
                    likeness.append(_likeness(model, x))
            return [pa.array(np.concatenate(langs), pa.string()), np.concatenate(scores), np.concatenate(likeness)]
        return make

    schema = f"{prefix}lang_pred string, {prefix}score double, {prefix}likeness double"
    return append_columns(docs, [text], schema, start)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents outside the held-out fold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumn("held_out", held_out("doc_id", 4))
    model = train(docs.where(~F.col("held_out")))
    return predict(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def known_language(spark: SparkSession, docs: DataFrame, folder: str, least_likeness: float = 0.0) -> DataFrame:
    """The documents in the languages that ``docs`` are marked with: no gibberish, no unknown language.

    Null and empty texts, and those without any letter, go. Repeated rows stay or go together.
    """
    judged = predict(docs, train(docs), prefix="__")
    kept = judged.where((F.col("__lang_pred") != UNKNOWN) & (F.col("__likeness") >= least_likeness))
    return kept.select(*docs.columns)
