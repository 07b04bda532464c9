"""Document fingerprints whose agreement estimates generalised Jaccard similarity.

Consistent weighted sampling: for every weighted term and every sample a hash supplies two gamma variates
and a uniform one; the term with the smallest resulting value is the sample.  Two documents draw the same
sample with a probability equal to the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SAMPLES = 64
# Groups of terms, a power of two, that share the samples among them.
PARTS = 4
# Hexadecimal digits that a fingerprint keeps of each sample.
DIGITS = 4

_SPACES = " \t\n\x0b\f\r"


def _computed(rows: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``keep`` and new columns that later lambdas may refer to: a generator fixes their values once per row."""
    made = F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return rows.select(*keep, made.alias(*columns))


def shingles(texts: DataFrame, text: str, keep: list[str], words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per different run of ``words`` words in each text: ``keep``, ``term`` (its hash) and ``weight`` (its count).

    Words are lower-cased and separated by ASCII white space.  A text of fewer words is one run; so is an empty or
    null one.  A text's runs are sorted and counted within its row, so no row is shuffled for it.
    """
    split = F.split(F.lower(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(_SPACES))), r"[\x20\x09-\x0D]+")
    runs = F.greatest(F.size("words") - (words - 1), F.lit(1))
    columns = [f"word_{i}" for i in range(words)]
    rows = texts.select(*keep, split.alias("words")).select(*keep, "words", runs.alias("runs"))
    aligned = F.arrays_zip(*[F.slice("words", i + 1, "runs").alias(c) for i, c in enumerate(columns)])
    hashes = F.sort_array(F.transform(aligned, lambda run: F.xxhash64(*[run[c] for c in columns])))
    rows = _computed(rows, keep, terms=hashes)
    first = F.filter(F.sequence(F.lit(0), F.size("terms") - 1),
                     lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    rows = _computed(rows, [*keep, "terms"], first=first)
    counted = F.transform("first", lambda at, i: F.struct(
        F.get("terms", at).alias("term"),
        (F.coalesce(F.get("first", i + 1), F.size("terms")) - at).cast("double").alias("weight")))
    return rows.select(*keep, F.inline(counted))


def _sample_value(index: int) -> Column:
    """Value of a term for one sample; the smallest of a document wins.

    With gamma(2, 1) variates r and c, a uniform b and weight w: t = floor(ln w / r + b), value = c exp(-r (t - b + 1)).
    It depends on the weight only through t, so documents in which a term weighs much the same agree on it.
    """
    scale = 2.0 ** -31
    low = lambda h: (h.bitwiseAND(F.lit(0x7FFFFFFF)) + 0.5) * scale
    high = lambda h: (F.shiftrightunsigned(h, 33) + 0.5) * scale
    first, second, third = (F.xxhash64("term", F.lit(3 * index + i)) for i in range(3))
    r, c, b = -F.log(low(first) * high(first)), -F.log(low(second) * high(second)), low(third)
    return c * F.exp(-r * (F.floor(F.col("log_weight") / r + b) - b + 1))


def sample_terms(terms: DataFrame, keep: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keep`` and ``fingerprint`` per group of rows with equal ``keep``, from its ``term`` hashes and positive ``weight``.

    A group holds each term once, with its whole weight.  Terms are dealt into ``PARTS`` by their hash and each part
    draws its own share of the samples, so a term is tried for a few samples instead of all; a part without terms
    takes the samples of the next one.  Each task reduces its rows to one per group and part before anything is
    shuffled, so frequent terms and long documents do not gather anywhere.
    """
    drawn = range(samples // PARTS)
    weighted = terms.select(*keep, "term", F.col("term").bitwiseAND(PARTS - 1).alias("share"), F.log("weight").alias("log_weight"))
    least = weighted.groupBy(*keep, "share").agg(*[F.min(_sample_value(i)).alias(f"sample_{i}") for i in drawn])
    digits = [F.substring(F.lpad(F.hex(F.xxhash64(f"sample_{i}")), 16, "0"), 1, DIGITS) for i in drawn]
    parts = least.select(*keep, "share", F.lower(F.concat(*digits)).alias("digits")).groupBy(*keep).agg(
        *[F.max(F.when(F.col("share") == p, F.col("digits"))).alias(f"part_{p}") for p in range(PARTS)])
    filled = [F.coalesce(*[f"part_{(p + i) % PARTS}" for i in range(PARTS)]) for p in range(PARTS)]
    return parts.select(*keep, F.concat(*filled).alias("fingerprint"))


def fingerprints(texts: DataFrame, keep: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """Fingerprint of each text, beside the ``keep`` columns, which together must tell the rows apart.

    Equal texts have equal fingerprints; all empty and null texts share one.
    """
    return sample_terms(shingles(texts, text, keep), keep, samples)


def likeness(a: str, b: str, samples: int = SAMPLES) -> Column:
    """Share of samples on which two fingerprints agree: an estimate of their texts' generalised Jaccard similarity."""
    part = lambda c, i: F.substring(c, i * DIGITS + 1, DIGITS)
    return sum(((part(a, i) == part(b, i)).cast("int") for i in range(samples)), F.lit(0)) / samples
