"""Score toxicity with a weighted lexicon.

Text is normalized so that homoglyphs and leetspeak cannot hide a term, then a single Aho-Corasick
pass finds all terms and exception phrases. The total weight of the terms outside exceptions,
divided by the text length, gives a density, which a logistic function maps to a score.

Scoring needs no shuffle. Rows are scored independently, so ids do not matter, and null or empty
text gets the same score as any other text with no matches.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, exp, log, when

from daybook.llm.batches import chunked_udf, iter_text_chunks
from daybook.llm.labelled import sample_labelled_documents
from daybook.scratch import materialize, scratch_scope

THRESHOLD = 0.3

# Allowlist of harmless phrases containing words that are otherwise insults.
EXCEPTIONS = (
    "trash can",
    "trash bag",
    "trash bin",
    "take out the trash",
    "garbage collection",
    "garbage collector",
    "clown fish",
    "circus clown",
    "pond scum",
    "soap scum",
    "idiot proof",
)

# Map Cyrillic and Greek letters to their Latin look-alikes.
_HOMOGLYPHS = {
    **str.maketrans("АВЕКМНОРСТУХЅІЈаекорсухѕіјԁһӏ", "ABEKMHOPCTYXSIJaekopcyxsijdhl"),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορτυχ", "ABEZHIKMNOPTYXaikvoptux"),
}
# The soft hyphen and zero-width characters.
_INVISIBLE = (0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)
_DEOBFUSCATION_MAP = _HOMOGLYPHS | dict.fromkeys(_INVISIBLE)
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(map(chr, _DEOBFUSCATION_MAP))}]+")

# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = str.maketrans("0134578@$!", "oieastbasi")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")

# Smoothing added to every word count, so one match in a short text gives no extreme density.
_PRIOR_WORDS = 20
# Prior estimate of the number of toxic words in a corpus's vocabulary.
_EXPECTED_TERMS = 50
_RESULT_SCHEMA = "struct<score: double, density: double, terms: array<string>>"


def normalize_words(text: str | None) -> list[str]:
    """Tokenize text into normalized words for matching.

    Normalizes case, Unicode compatibility forms, homoglyphs and leetspeak within words. Standalone
    numbers and accents are preserved. Since `1` can mean either `i` or `l`, both map to `i`.
    """
    text = unicodedata.normalize("NFKC", text or "")
    text = _OBFUSCATION_PATTERN.sub(
        lambda run: run[0].translate(_DEOBFUSCATION_MAP), text
    ).lower()
    return _WORD_PATTERN.findall(
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text).replace("l", "i")
    )


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak adjacent to a letter, ignoring a word's leading and trailing punctuation."""
    after_letter = run.string[run.start() - 1 : run.start()].isalpha()
    before_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not (after_letter or before_letter):
        return run[0]
    trimmed = run[0] if before_letter else run[0].rstrip("@$!")
    return (trimmed if after_letter else trimmed.lstrip("@!")).translate(_LEETSPEAK_MAP)


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with positive weights; only whole words match.

    The score is the logistic function of `intercept + slope * sqrt(density)`.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -4.0
    slope: float = 40.0

    def assess(self, text: str | None) -> tuple[float, float, list[str]]:
        """Return the score, density and distinct matched terms for one text."""
        words = normalize_words(text)
        hits: list[tuple[int, str]] = []
        # Matches are ordered by end offset, longest first, so an exception comes after the terms
        # that end inside it and before those that share its end offset.
        exception_end = -1
        for end, (length, term) in self._matches(f" {' '.join(words)} "):
            start = end - length
            if term is None:
                exception_end, overlapping = end, []
                while hits and hits[-1][0] + self._longest > start:
                    overlapping.append(hits.pop())
                hits += [hit for hit in reversed(overlapping) if hit[0] < start]
            elif end != exception_end:
                hits.append((start, term))
        density = sum(self.weights[term] for _, term in hits) / (
            len(words) + _PRIOR_WORDS
        )
        logit = self.intercept + self.slope * math.sqrt(density)
        return (
            0.5 + 0.5 * math.tanh(logit / 2),
            density,
            sorted({term for _, term in hits}),
        )

    def _matches(self, normalized: str) -> Iterator[tuple[int, tuple[int, str | None]]]:
        return self._automaton.iter(normalized) if len(self._automaton) else iter(())

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = {term: term for term in self.weights} | dict.fromkeys(self.exceptions)
        for phrase, term in entries.items():
            if words := normalize_words(phrase):
                key = f" {' '.join(words)} "
                automaton.add_word(key, (len(key), term))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._automaton.keys()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a `toxicity` struct with the `score` (0 to 1), `density` and matched `terms`."""
    return docs.withColumn("toxicity", _toxicity_column(lexicon))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`."""
    return docs.filter(_toxicity_column(lexicon)["score"] < threshold)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = EXCEPTIONS,
    max_rows: int = 40_000,
    max_terms: int = 20_000,
) -> Lexicon:
    """Learn terms, weights and score calibration from the documents in `labels (doc_id, label)`.

    Unless both classes are present, the lexicon is empty and every score is near 0.

    Args:
        max_rows: limit on the labelled documents to read; see `sample_labelled_documents`.
        max_terms: maximum lexicon size; the most significant words are kept.
    """
    with scratch_scope():
        sample = materialize(sample_labelled_documents(docs, labels, max_rows))
        n_toxic, n_total = sample.agg(count_if(col("label") == 1), count("*")).first()
        if not 0 < n_toxic < n_total:
            return Lexicon({}, exceptions)
        terms = _find_toxic_terms(sample, n_toxic / n_total)
        top_terms = terms.orderBy(desc("significance"), "word").limit(max_terms)
        lexicon = Lexicon(
            {row.word: row.weight for row in top_terms.collect()}, exceptions
        )
        scored = sample.select(_toxicity_column(lexicon)["density"], "label").collect()
    densities, sample_labels = np.array(sorted(scored)).T
    intercept, slope = _fit_logistic_regression(np.sqrt(densities), sample_labels)
    return replace(lexicon, intercept=intercept, slope=slope)


def _toxicity_column(lexicon: Lexicon) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        scores, densities, terms = zip(*map(lexicon.assess, texts.to_pylist()))
        columns = [
            pa.array(scores),
            pa.array(densities),
            pa.array(terms, pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "density", "terms"])

    return chunked_udf(score_batch, _RESULT_SCHEMA)("text")


def _find_toxic_terms(sample: DataFrame, base_rate: float) -> DataFrame:
    """Return `(word, weight, significance)` for words that occur mostly in toxic documents.

    A word's effect size is its smoothed toxic document rate, rescaled so that `base_rate` is 0 and
    the maximum is 1. Its significance is the log-likelihood ratio of its observed rate against
    `base_rate`. The weight is the effect size times the probability that the association is not
    due to chance, adjusted for multiple comparisons.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            doc_freq, toxic_freq = Counter(), Counter()
            for text, label in zip(
                chunk["text"].to_pylist(), chunk["label"].to_pylist()
            ):
                words = set(normalize_words(text))
                doc_freq.update(words)
                toxic_freq.update(words if label else ())
            yield pa.record_batch(
                [
                    list(doc_freq),
                    list(doc_freq.values()),
                    [toxic_freq.get(w, 0) for w in doc_freq],
                ],
                schema=pa.schema(
                    {"word": pa.string(), "seen": pa.int32(), "toxic": pa.int32()}
                ),
            )

    counts = materialize(
        sample.select("text", "label")
        .mapInArrow(count_doc_frequencies, "word string, seen int, toxic int")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("toxic").alias("toxic"))
        .filter("seen >= 3")
    )
    n_docs, n_toxic = col("seen"), col("toxic")

    def llr_term(observed: Column, rate: float) -> Column:
        return when(observed > 0, observed * log(observed / (n_docs * rate))).otherwise(
            0
        )

    effect = ((n_toxic + 2 * base_rate) / (n_docs + 2) - base_rate) / (1 - base_rate)
    significance = llr_term(n_toxic, base_rate) + llr_term(
        n_docs - n_toxic, 1 - base_rate
    )
    spurious_odds = counts.count() / _EXPECTED_TERMS * exp(-significance)
    return counts.filter(effect >= 0.5).select(
        "word",
        (effect / (1 + spurious_odds)).alias("weight"),
        significance.alias("significance"),
    )


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with damped Newton steps and return its intercept and slope.

    Targets are smoothed away from 0 and 1 (Platt, 1999), so separable labels have a finite fit.
    """
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([np.ones_like(inputs), inputs])

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    weights = np.zeros(2)
    while True:
        predicted = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - predicted))
        while loss(weights + step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights + step) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = weights + step
