"""Toxicity scores from boosted trees over a few dense features of each text.

A lexicon of words and word beginnings that mark toxic texts is learned from labelled documents.  The
trees see how dense those words are, how often they stand near a second-person pronoun, and rates of
capitals, punctuation and disguised spellings; an isotonic fit turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from marquee.llm import spans
from marquee.session import ensure_checkpoint_dir

# Labelled documents that a model is fitted on, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
# Beginnings of words (bytes) that may enter the lexicon beside whole words.
STEMS = (4, 5, 6)
# A lexicon entry occurs in at least this many toxic documents, and this share of them.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.01
# Least log ratio of its frequency in toxic documents to that in others.
LEAST_LOG_RATIO = 2.5
# Most entries of a lexicon, kept by toxic documents that hold them; it bounds what every task holds.
LEXICON_TERMS = 4096
NEAR_WORDS = 5
# Every word has several hashes here, so slices are small.
SLICE_BYTES = 1 << 20
TREES, DEPTH = 20, 3
HELD_OUT = 5

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine deinen ihr euch euer eure tu toi ton ta tes te "
                 "vous votre vos tú ti tuyo usted ustedes vosotros vuestro").split()
# Characters that stand in for letters in disguised spellings.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}

FEATURES = ["log_words", "lexicon_weight", "lexicon_density", "strongest", "near_second_person", "second_person_rate",
            "disguised_lexicon", "disguised_rate", "capitals_rate", "shouted_rate", "punctuation_rate", "exclamation_rate",
            "stretched_rate"]

_LEET = spans.LOWER_ASCII.copy()
for _from, _to in STAND_INS.items():
    _LEET[ord(_from)] = ord(_to)
_IS_LEET = _LEET != spans.LOWER_ASCII
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[0x61:0x7B] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[0x41:0x5B] = True
_WORD = _ASCII_LETTER.copy()
_WORD[0x80:] = True
_WORD[ord("'")] = True


@dataclass
class Terms:
    """Words of some texts, and for each the hashes under which the lexicon may hold it."""

    words: spans.Words
    hashes: list[tuple[np.ndarray, np.ndarray]]
    disguised: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    out = spans.LOWER_ASCII[data]
    # Latin capitals with accents (C3 80 to C3 9E) lie 0x20 below their small letters.
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    out[accented] += 0x20
    return out


def _terms(texts: spans.Texts) -> Terms:
    lower = _lower(texts.data)
    undone = np.flatnonzero(_IS_LEET[lower[:-1]] & (_ASCII_LETTER[lower[1:]] | _IS_LEET[lower[1:]]))
    plain = lower.copy()
    plain[undone] = _LEET[lower[undone]]
    words = spans.find_words(replace(texts, data=plain), _WORD)
    changed = np.zeros(len(plain) + 1, dtype=np.int64)
    changed[undone + 1] = 1
    changed = np.cumsum(changed)
    hashes = [(np.arange(len(words.rows)), spans.hash_spans(plain, words.starts, words.ends))]
    for size in STEMS:
        long = np.flatnonzero(words.ends - words.starts >= size)
        stems = spans.hash_spans(plain, words.starts[long], words.starts[long] + size)
        hashes.append((long, spans.scramble(stems + np.uint64(size))))
    return Terms(words, hashes, changed[words.ends] > changed[words.starts])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of either label that hold each term, summed over a slice of texts."""
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for texts in spans.text_slices(batch.column("body"), SLICE_BYTES):
            terms = _terms(texts)
            rows = np.concatenate([terms.words.rows[i] for i, _ in terms.hashes])
            every = np.concatenate([h for _, h in terms.hashes])
            _, once = np.unique(every ^ spans.scramble(rows.astype(np.uint64)), return_index=True)
            found, place = np.unique(every[once], return_inverse=True)
            label = toxic[texts.first + rows[once]] == 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.bincount(place, label, len(found)).astype(np.int64)),
                 pa.array(np.bincount(place, ~label, len(found)).astype(np.int64))], names=["term", "toxic", "clean"])


def _term_contexts(terms):
    """Each given term beside the word before it, once per slice of texts."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in spans.text_slices(batch.column("body"), SLICE_BYTES):
                found = _terms(texts)
                words = found.hashes[0][1]
                before = np.concatenate([np.zeros(1, np.uint64), words[:-1]])[:len(words)]
                pairs = [np.zeros((0, 2), np.uint64)]
                for which, hashes in found.hashes:
                    hit = _find(terms.value, hashes) >= 0
                    pairs.append(np.column_stack([hashes[hit], before[which[hit]]]))
                both = np.unique(np.concatenate(pairs), axis=0).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())],
                                                 names=["term", "before"])

    return contexts


def learn_lexicon(training: DataFrame, most_terms: int = LEXICON_TERMS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights (log frequency ratios) of terms typical of toxic texts, from ``body`` and ``toxic``.

    A term must follow as many different words as the documents it needs: what only copies of one
    toxic text share is not toxic in itself.
    """
    sizes = training.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = sizes[0] or 0, sizes[1] or 0
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * toxic)
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    chosen = (training.select("body", "toxic").mapInArrow(_term_counts, "term bigint, toxic bigint, clean bigint")
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where(F.col("toxic") >= least).select("term", "toxic", weight.alias("weight"))
              .where(F.col("weight") >= LEAST_LOG_RATIO).orderBy(F.desc("toxic"), "term").limit(most_terms))
    terms = sorted((r["term"] & (1 << 64) - 1, r["weight"]) for r in chosen.collect())
    shared = training.sparkSession.sparkContext.broadcast(np.array([t for t, _ in terms], dtype=np.uint64))
    contexts = (training.where("toxic = 1").select("body").mapInArrow(_term_contexts(shared), "term bigint, before bigint")
                .distinct().groupBy("term").count().where(F.col("count") >= least))
    varied = {r["term"] & (1 << 64) - 1 for r in contexts.collect()}
    terms = [t for t in terms if t[0] in varied]
    return np.array([t for t, _ in terms], dtype=np.uint64), np.array([w for _, w in terms], dtype=np.float64)


def _hash_words(words: list[str]) -> np.ndarray:
    data = np.frombuffer("".join(words).encode() + bytes(8), dtype=np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return np.sort(spans.hash_spans(data, ends - [len(w.encode()) for w in words], ends))


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Position of each hash in a sorted array, or -1."""
    if not len(sorted_hashes):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[at] == hashes, at, -1)


def text_features(texts: spans.Texts, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """One row of ``FEATURES`` per text; all zeros for an empty one."""
    terms, n = _terms(texts), len(texts)
    rows = terms.words.rows
    weight = np.zeros(len(rows))
    for which, hashes in terms.hashes:
        at = _find(lexicon[0], hashes)
        hit = np.flatnonzero(at >= 0)
        weight[which[hit]] = np.maximum(weight[which[hit]], lexicon[1][at[hit]])
    marked = weight > 0
    second = _find(_hash_words(SECOND_PERSON), terms.hashes[0][1]) >= 0
    near = np.zeros(len(rows), dtype=bool)
    for lag in range(1, NEAR_WORDS + 1):
        same = rows[lag:] == rows[:-lag]
        near[lag:] |= same & second[:-lag]
        near[:-lag] |= same & second[lag:]
    count = lambda mask: np.bincount(rows[mask], minlength=n).astype(float)
    words = np.maximum(np.bincount(rows, minlength=n), 1)
    strongest = np.zeros(n)
    np.maximum.at(strongest, rows[marked], weight[marked])

    size = int(texts.offsets[-1])
    data = texts.data[:size]
    per_text = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[texts.offsets]).astype(float)
    length = np.maximum(np.diff(texts.offsets), 1)
    upper = _UPPER[data]
    uppers = np.concatenate([[0], np.cumsum(upper)])
    span = terms.words.ends - terms.words.starts
    shouted = (span > 1) & (uppers[terms.words.ends] - uppers[terms.words.starts] == span)
    punctuation = (data > 0x20) & (data < 0x7F) & ~_ASCII_LETTER[spans.LOWER_ASCII[data]] & ((data < 0x30) | (data > 0x39))
    stretched = np.zeros(size, dtype=bool)
    stretched[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] > 0x20)
    return np.column_stack([
        np.log1p(np.bincount(rows, minlength=n)), np.bincount(rows, weight, n), count(marked) / words, strongest,
        count(marked & near), count(second) / words, count(marked & terms.disguised), count(terms.disguised) / words,
        per_text(upper) / length, count(shouted) / words, per_text(punctuation) / length, per_text(data == 0x21) / length,
        per_text(stretched) / length])


def _add_features(rows: DataFrame, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``rows`` (with a string column ``body``) with ``body`` replaced by its vector of ``features``."""
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(t, shared.value) for t in spans.text_slices(batch.column("body"), SLICE_BYTES)]
            table = np.concatenate([np.zeros((0, len(FEATURES))), *found])
            offsets = pa.array(np.arange(len(table) + 1) * len(FEATURES), pa.int32())
            features = pa.ListArray.from_arrays(offsets, pa.array(table.ravel()))
            kept = [c for c in batch.schema.names if c != "body"]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], features], names=[*kept, "features"])

    schema = rows.drop("body").schema.add("features", ArrayType(DoubleType()))
    return rows.mapInArrow(featurise, schema).withColumn("features", array_to_vector("features"))


@dataclass
class ToxicityModel:
    """A fitted lexicon, trees and calibration; without examples of both labels ``constant`` is every score."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float = 0.0

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """One row per document: ``row`` (all its columns) and ``score``, from 0 to 1."""
        rows = documents.select(F.struct("*").alias("row"), F.col(text).alias("body"))
        if self.trees is None:
            return rows.select("row", F.lit(self.constant).alias("score"))
        raw = self.trees.transform(_add_features(rows, self.lexicon))
        return (self.calibration.transform(raw.select("row", vector_to_array("probability")[1].alias("raw")))
                .select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score")))


def held_out(id_column: str) -> Column:
    """Whether a document's label is never learned from: one id in five, by checksum."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % HELD_OUT == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                 label: str = "toxic", training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``training_rows`` labelled documents that are not held out, chosen by a hash of their ids.

    Repeated labels of a document count once (toxic if any says so); null labels and ids, and labels without a
    document, are left out.  A quarter of the rows calibrates the trees that the others grow.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = (labels.where(~held_out(id_column)).select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("toxic"))
             .dropna().groupBy("id").agg(F.max("toxic").alias("toxic")))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("body"))
    training = (texts.join(F.broadcast(chosen), "id").withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)))
                .select("toxic", "fold", "body").checkpoint())
    share = training.agg(F.avg("toxic")).first()[0] or 0.0
    # The rows that calibrate the trees must be as new to the lexicon as later documents are.
    lexicon = learn_lexicon(training.where("fold > 0"))
    rows = _add_features(training, lexicon).withColumnRenamed("toxic", "label").coalesce(4).checkpoint()
    grown = rows.where("fold > 0").groupBy("label").count().count()
    if grown < 2:
        return ToxicityModel(lexicon, None, None, float(share))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=7).fit(rows.where("fold > 0"))
    apart = rows.where("fold = 0") if rows.where("fold = 0").groupBy("label").count().count() == 2 else rows
    raw = trees.transform(apart).select(vector_to_array("probability")[1].alias("raw"), F.col("label").cast("double"))
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raw)
    return ToxicityModel(lexicon, trees, calibration)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """``documents`` (all columns) with a score below ``threshold``."""
    return model.score(documents, text).where(F.col("score") < threshold).select("row.*")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from the model."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = fit_toxicity(documents, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return model.score(documents).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
