"""Toxicity scores from weak supervision.

1. Terms (words, and the first 4, 5 and 6 bytes of words, which catch inflected and
   compounded forms) that marked texts hold far more often than others are sorted into
   lexicons. Each lexicon is a voter, and so are a few patterns and the given marks.
2. A generative label model estimates, by expectation maximisation, how often each voter
   votes for either class of text, and how much voters repeat each other beyond that.
   It gives each text a probability, in which voters that agree anyway count for less.
3. A linear classifier over the terms learns those probabilities. It alone scores texts.

Models are fitted on the driver from a bounded sample of labelled texts; terms are
counted, and all texts scored, in parallel. The sample may hold another share of toxic
texts than all labelled ones do, so each sampled text counts as often as there are
labelled texts of its class for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runway.llm.tables import with_text_columns, written
from runway.llm.words import ALPHANUMERIC, Words, hash_words, mixed, slices

#: Labelled texts of each class that a model is fitted on, at most.
SAMPLE_PER_CLASS = 15_000
MOST_TERMS = 4_000
#: Least likelihood ratio statistic of a term; chance alone gives about one in ten million terms that much.
LEAST_EVIDENCE = 30.0
PREFIXES = (4, 5, 6)
LEXICONS_PER_KIND = 2
#: Share of capital letters from which a text shouts.
_SHOUT = 0.5
#: Share of wrong marks that the label model reckons with.
MARK_ERROR = 0.005
#: Penalty on squared weights, in texts.
RIDGE = 0.5


@dataclass
class Classifier:
    """Sorted term hashes with a weight each, then the weight of a text's length, and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def _term_hashes(words: Words) -> Iterator[np.ndarray]:
    """The term hashes of all words, kind by kind; the last two bits tell the kind."""
    for kind, hashes in enumerate([words.hashes, *words.prefixes.values()]):
        yield hashes & ~np.uint64(3) | np.uint64(kind)


def _terms_in(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``text, term, value``: which of the sorted ``terms`` each text holds, and how strongly.

    The value grows with the logarithm of the count. One more term stands for the text's
    length, since long texts hold any term by chance more often.
    """
    words = hash_words(texts, ALPHANUMERIC, PREFIXES)
    maybe = np.zeros(1 << 16, bool)
    maybe[terms >> np.uint64(48)] = True
    pairs = [np.zeros((2, 0), np.int64)]
    for hashes in _term_hashes(words) if len(terms) else ():
        near = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        at = np.minimum(np.searchsorted(terms, hashes[near]), len(terms) - 1)
        found = terms[at] == hashes[near]
        pairs.append(np.stack((np.searchsorted(words.bounds, near[found], "right") - 1, at[found])))
    of, term = np.concatenate(pairs, axis=1)
    key, counts = np.unique(of * (len(terms) + 1) + term, return_counts=True)
    lengths = np.arange(len(texts)) * (len(terms) + 1) + len(terms)
    key, value = np.concatenate((key, lengths)), np.concatenate((np.log2(1 + counts), np.log2(1 + words.counts) / 8))
    order = np.argsort(key, kind="stable")
    return key[order] // (len(terms) + 1), key[order] % (len(terms) + 1), value[order]


def _sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, mark_col: str) -> tuple[DataFrame, np.ndarray]:
    """``text, mark`` of up to ``SAMPLE_PER_CLASS`` labelled texts of each class, and the number of all such texts by class.

    Each text counts once, however many documents hold it.
    """
    mark = F.when(F.col(mark_col) == 1, 1).when(F.col(mark_col) == 0, 0)
    marks = labels.select(F.col(id_col), mark.alias("mark")).where(F.col(id_col).isNotNull() & F.col("mark").isNotNull())
    texts = docs.select(id_col, F.col(text_col).alias("text"), F.xxhash64(text_col).alias("digest")).where("text is not null")
    labelled = texts.select(id_col, "digest").join(marks, id_col).groupBy("digest").agg(F.max("mark").alias("mark"))
    labelled = written(labelled, "labelled-digests")
    parts = [labelled.where(F.col("mark") == mark).orderBy("digest").limit(SAMPLE_PER_CLASS) for mark in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    sample = texts.select("text", "digest").join(chosen, "digest").groupBy("text").agg(F.max("mark").alias("mark"))
    return written(sample, "labelled"), _by_class(labelled)


def _by_class(marked: DataFrame) -> np.ndarray:
    """The number of rows marked 0, and of those marked 1."""
    return np.array(marked.agg(F.count_if(F.col("mark") == 0), F.count_if(F.col("mark") == 1)).first(), float)


def _evidence(a: F.Column, b: F.Column, share: float) -> F.Column:
    """Likelihood ratio statistic of a term in ``a`` marked and ``b`` other texts, where ``share`` of all texts are marked."""
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (a + b) / expected)).otherwise(0.0)
    return 2 * (part(a, share) + part(b, 1 - share))


def _find_terms(sample: DataFrame, sampled: np.ndarray, every: np.ndarray) -> np.ndarray:
    """The terms that tell marked texts best, by their likelihood ratio statistic.

    Whether chance explains a term is judged by the ``sampled`` texts of each class; how
    much it tells, by the numbers that follow from them for ``every`` labelled text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text", 2 << 20):
                words = hash_words(batch.column("text"), ALPHANUMERIC, PREFIXES)
                owner, marks = words.owners(), batch.column("mark").to_numpy()
                for hashes in _term_hashes(words):
                    order = np.lexsort((owner, hashes))
                    h, o = hashes[order], owner[order]
                    once = np.concatenate(([True], (h[1:] != h[:-1]) | (o[1:] != o[:-1])))[: len(h)]
                    terms, at = np.unique(h[once], return_inverse=True)
                    marked = np.bincount(at, marks[o[once]], len(terms)).astype(np.int64)
                    every = np.bincount(at, minlength=len(terms))
                    yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(marked), pa.array(every - marked)], ["term", "a", "b"])

    counts = sample.mapInArrow(count, "term bigint, a bigint, b bigint").groupBy("term").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    a, b = (F.col(c) * F.lit(float(n)) for c, n in zip("ab", (every / sampled)[::-1]))
    share = float(every[1] / every.sum())
    certain = _evidence(F.col("a"), F.col("b"), float(sampled[1] / sampled.sum())) >= LEAST_EVIDENCE
    best = counts.where(certain & (a / (a + b) > max(0.5, share))).withColumn("evidence", _evidence(a, b, share))
    rows = best.orderBy(F.desc("evidence"), "term").limit(MOST_TERMS).select("term").toPandas()
    return np.sort(rows["term"].to_numpy(np.int64).view(np.uint64))


def _votes(texts: pa.Array, marks: np.ndarray, found: tuple[np.ndarray, np.ndarray, np.ndarray], terms: np.ndarray) -> np.ndarray:
    """One column for each voter: 1 for toxic, -1 for clean, 0 for no opinion."""
    n = len(marks)
    of, term, value = (x[found[1] < len(terms)] for x in found)
    lexicon = (terms & np.uint64(3)).astype(np.int64) * LEXICONS_PER_KIND + (mixed(terms) % np.uint64(LEXICONS_PER_KIND)).astype(np.int64)
    votes = np.zeros((n, (1 + len(PREFIXES)) * LEXICONS_PER_KIND), np.int8)
    votes[of, lexicon[term]] = 1
    strength = np.bincount(of, value, n)
    counts = pa.compute.utf8_length(texts).to_numpy(zero_copy_only=False)
    capitals = pa.compute.count_substring_regex(texts, r"\p{Lu}").to_numpy(zero_copy_only=False)
    patterns = [
        np.where(strength == 0, -1, 0),  # no term at all
        np.where(strength > 2 * len(PREFIXES), 1, 0),  # several words
        np.where(capitals > _SHOUT * np.maximum(counts, 1), 1, 0),  # shouting
        np.where(pa.compute.count_substring_regex(texts, r"[!?]{3}").to_numpy(zero_copy_only=False) > 0, 1, 0),
        np.where(marks == 1, 1, -1),
    ]
    return np.concatenate((votes, np.stack(patterns, axis=1).astype(np.int8)), axis=1)


def label_model(votes: np.ndarray, prior: float, steps: int = 50, each: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability of class 1 for each row, each voter's vote rates by class, and the voters' weights.

    Rates are estimated by expectation maximisation, starting from the last voter, the
    given marks, whose error rate is a parameter and whose weight is 1. Another voter's weight is one over the number of voters that it amounts to: itself, and every other
    one to the degree in which their votes correlate within the classes. ``each`` says how
    many texts each row stands for (one by default).
    """
    each = np.ones(len(votes)) if each is None else each
    ballots = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    belief = 0.5 + 0.45 * votes[:, -1]
    weights = np.ones(votes.shape[1])
    rates = np.zeros((2, votes.shape[1], 3))
    for step in range(steps):
        for label, share in enumerate(((1 - belief) * each, belief * each)):
            rates[label] = (np.einsum("n,nvk->vk", share, ballots) + 0.1) / (share.sum() + 0.3)
        rates[:, -1] = [[1 - MARK_ERROR, 0.5, MARK_ERROR], [MARK_ERROR, 0.5, 1 - MARK_ERROR]]
        if step % 10 == 9:
            rest = votes - np.einsum("nl,lv->nv", np.stack((1 - belief, belief), axis=1), rates[:, :, 2] - rates[:, :, 0])
            spread = np.sqrt(np.average(rest**2, axis=0, weights=each)) + 1e-9
            alike = np.abs(rest.T * each @ rest / each.sum() / np.outer(spread, spread))
            np.fill_diagonal(alike, 1)
            weights = 1 / alike.sum(axis=1)
            weights[-1] = 1
        odds = np.log(prior / (1 - prior)) + np.einsum("nvk,vk,v->n", ballots, np.log(rates[1] / rates[0]), weights)
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief, rates, weights


def _linear(of: np.ndarray, term: np.ndarray, value: np.ndarray, belief: np.ndarray, each: np.ndarray, n_terms: int, steps: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, with weights kept small, by accelerated gradient steps.

    ``each`` says how many texts each one stands for.
    """
    n, size = len(belief), 1 + float(np.bincount(of, value).max())
    weights, bias, ahead, ahead_bias = np.zeros(n_terms), 0.0, np.zeros(n_terms), 0.0
    part, decay = each / each.sum(), RIDGE / each.sum()
    rates = 1 / (size * np.bincount(term, value * part[of], n_terms) / 4 + decay)  # rare terms take larger steps
    for step in range(steps):
        guess = 1 / (1 + np.exp(-(np.bincount(of, ahead[term] * value, n) + ahead_bias)))
        error = (guess - belief) * part
        new, new_bias = ahead - rates * (np.bincount(term, error[of] * value, n_terms) + decay * ahead), ahead_bias - 4 / size * error.sum()
        pace = step / (step + 3)
        ahead, ahead_bias = new + pace * (new - weights), new_bias + pace * (new_bias - bias)
        weights, bias = new, new_bias
    return weights, float(bias)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark_col: str = "toxic") -> Classifier:
    """Learns from the rows of ``labels`` (1 in ``mark_col``: toxic) and the texts they belong to.

    Labels other than 0 and 1, without an id or without a text are left out. Without any
    marked text, or any other, there is nothing to tell apart: every text then scores the
    share of marked ones.
    """
    sample, every = _sample(docs, labels, id_col, text_col, mark_col)
    sampled = _by_class(sample)
    n = int(sampled.sum())
    share = min(max((every[1] + 0.01) / (every.sum() + 1), 1e-4), 1 - 1e-4)
    nothing = Classifier(np.zeros(0, np.uint64), np.zeros(1), float(np.log(share / (1 - share))))
    if not sampled.all():
        return nothing
    terms = _find_terms(sample, sampled, every)
    if not len(terms):
        return nothing

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                of, term, value = found = _terms_in(batch.column("text"), terms)
                votes = _votes(batch.column("text"), batch.column("mark").to_numpy(), found, terms)
                bounds = pa.array(np.searchsorted(of, np.arange(len(batch) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, x) for x in (pa.array(term, pa.int32()), pa.array(value))]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes() for v in votes], pa.binary()), *lists], ["votes", "terms", "values"])

    rows = sample.mapInArrow(vote, "votes binary, terms array<int>, values array<double>").toArrow().combine_chunks()
    votes = np.frombuffer(b"".join(rows["votes"].to_pylist()), np.int8).reshape(n, -1)
    held = rows["terms"].combine_chunks()
    of = np.repeat(np.arange(n), pa.compute.list_value_length(held).to_numpy())
    each = (every / sampled)[(votes[:, -1] == 1).astype(int)]
    belief, _, _ = label_model(votes, share, each=each)
    weights, bias = _linear(of, held.flatten().to_numpy(), rows["values"].combine_chunks().flatten().to_numpy(), belief, each, len(terms) + 1)
    return Classifier(terms, weights, bias)


def scored(docs: DataFrame, model: Classifier, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text; null and empty texts score like texts without any term."""

    def score(texts: pa.Array) -> list[pa.Array]:
        of, term, value = _terms_in(texts, model.terms)
        total = np.bincount(of, model.weights[term] * value, len(texts)) + model.bias
        return [pa.array(1 / (1 + np.exp(-total)))]

    return with_text_columns(docs, text_col, StructType().add(score_col, "double"), score)
