"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field scores each word by its prefixes, suffixes, byte n-grams and lexicon
membership, and each pair of adjacent words by a learned transition weight. Training needs only document-level labels:
runs of words from the documents are shuffled into synthetic code-switched sequences.
"""

from __future__ import annotations

import io
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import arrays
from riskloom.llm.arrays import RaggedArray
from riskloom.llm.crf import Lattice
from riskloom.llm.documents import DOC_ID, LANGUAGE, TEXT, valid_utf8_text
from riskloom.llm.shared import BroadcastObject
from riskloom.llm.shingles import LETTERS, find_words, normalize_texts
from riskloom.operators.lookups import Lookup, join_lookups
from riskloom.sources import files

UNDETERMINED = "und"
MIN_SHARE = 0.5

AFFIX_BYTES = (1, 2, 3, 4, 5)
NGRAM_BYTES = (1, 2, 3)
FEATURE_BITS = 17
# Minimum number of a language's training excerpts that must contain a word for it to enter that language's lexicon.
LEXICON_EXCERPTS = 3
# Sample more documents than needed, because some contain no letters.
OVERSAMPLING_FACTOR = 2

# Texts are labelled in batches of about this size divided by the number of languages.
BATCH_BYTES = 2**23

RESULT_TYPE = "struct<lang_pred: string, score: double, spans: array<struct<start: bigint, end: bigint, lang: string>>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for single-process training on a sample of at most ``max_documents * excerpt_chars`` characters.

    Sampling is hash-based and stratified by language, and excerpts can come from anywhere in a document. Training runs
    ``epochs`` steps of AdaGrad on the L2-regularized log-likelihood of sequences that may switch language every
    ``run_words`` words on average.
    """

    documents_per_language: int = 300
    max_documents: int = 4000
    excerpt_chars: int = 600
    run_words: int = 20
    runs_per_sequence: int = 5
    epochs: int = 30
    step_size: float = 0.3
    penalty: float = 1.0
    seed: int = 42


class Lexicons(NamedTuple):
    """Sorted word hashes, each paired with the index of a language whose lexicon contains the word."""

    words: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model. If fitted without labelled text, it predicts ``und`` for every text."""

    languages: Sequence[str]
    lexicons: Lexicons
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, training: TrainingConfig = TrainingConfig()
    ) -> LanguageModel:
        """Train on rows that have a non-null ``lang`` and a text containing letters."""
        sample = _sample_documents(docs, training)
        languages, labels = np.unique(
            np.array(sample[LANGUAGE].to_pylist(), object), return_inverse=True
        )
        vocab = _Vocabulary(sample[TEXT].combine_chunks())
        excerpt_ids = vocab.words.hashes.owners
        lexicons = _build_lexicons(vocab.words.hashes.as_sets(), labels)
        model = cls(
            languages.tolist(),
            lexicons,
            np.zeros((len(languages), 2**FEATURE_BITS + len(languages))),
            np.zeros((len(languages), len(languages))),
        )
        if len(excerpt_ids):
            order, is_start = _simulate_code_switching(excerpt_ids, training)
            model._train(
                vocab.features(lexicons),
                vocab.codes[order],
                labels[excerpt_ids[order]],
                is_start,
                training,
            )
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            np.array(self.languages, str),
            *self.lexicons,
            self.weights,
            self.transitions,
        )
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        languages, words, labels, weights, transitions = np.load(
            io.BytesIO(files.read_bytes(spark, path))
        ).values()
        return cls(languages.tolist(), Lexicons(words, labels), weights, transitions)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Classify each row, including duplicates, from its full text alone. Return its unchanged ``doc_id`` and:

        - ``lang_pred``: the language of the most words, with ties broken alphabetically; ``und`` if the text is null
          or has no letters;
        - ``score``: the expected fraction of words in that language; 0 for ``und``;
        - ``spans``: runs of words with the same most likely language, as end-exclusive code point offsets.
        """
        return docs.select(
            DOC_ID, self._labels(docs.sparkSession).alias("found")
        ).select(DOC_ID, "found.*")

    def keep(
        self,
        docs: DataFrame,
        wanted: Collection[str] | None = None,
        min_score: float = MIN_SHARE,
    ) -> DataFrame:
        """Filter to rows predicted as a ``wanted`` language (default: any known one) with at least ``min_score``.

        Texts without letters are dropped. A model with no languages keeps every other row.
        """
        if not self.languages:
            return docs.filter(_has_letter(valid_utf8_text()))
        prediction = self._labels(docs.sparkSession)
        is_wanted = prediction["lang_pred"].isin(
            list(self.languages if wanted is None else wanted)
        )
        return docs.filter(is_wanted & (prediction["score"] >= min_score))

    def label(self, texts: pa.Array) -> pa.Array:
        """Return the predictions described in ``identify`` for a batch of non-null texts."""
        vocab = _Vocabulary(texts)
        words = vocab.words.hashes
        rows = vocab.words.hashes.owners
        scores = (
            vocab.features(self.lexicons).scores(self.weights).take(vocab.codes, axis=1)
        )
        # Label 0 is "undetermined". It has zero probability, so argmax selects it only for texts without words.
        marginals = np.zeros((1 + len(scores), len(rows)))
        if len(rows):
            marginals[1:] = Lattice(
                scores, arrays.is_run_start(rows), self.transitions
            ).marginals()
        shares = np.stack(
            [np.bincount(rows, row, len(words)) for row in marginals]
        ) / np.maximum(words.lengths, 1)
        shares = shares.round(6)
        word_labels = marginals.argmax(axis=0)
        label_names = pa.array([UNDETERMINED, *self.languages])
        runs = arrays.run_offsets(rows, word_labels)
        spans = arrays.build_struct_lists(
            np.searchsorted(runs[:-1], words.offsets),
            start=vocab.code_points(vocab.words.starts[runs[:-1]], rows[runs[:-1]]),
            end=vocab.code_points(vocab.words.ends[runs[1:] - 1], rows[runs[:-1]]),
            lang=label_names.take(word_labels[runs[:-1]]),
        )
        fields = [label_names.take(shares.argmax(axis=0)), shares.max(axis=0), spans]
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score", "spans"])

    def _labels(self, spark: SparkSession) -> Column:
        broadcast_model = BroadcastObject(spark, self)
        batch_bytes = BATCH_BYTES // (len(self.languages) + 1)

        @F.arrow_udf(RESULT_TYPE)
        def label(texts: pa.Array) -> pa.Array:
            batches = arrays.split_by_weight(arrays.byte_lengths(texts), batch_bytes)
            return pa.concat_arrays(
                [broadcast_model.value.label(texts[batch]) for batch in batches]
            )

        can_classify = _has_letter(valid_utf8_text()) & F.lit(bool(self.languages))
        return label(F.when(can_classify, valid_utf8_text()).otherwise(""))

    def _train(
        self,
        features: _SparseFeatures,
        word_ids: np.ndarray,
        labels: np.ndarray,
        is_start: np.ndarray,
        training: TrainingConfig,
    ) -> None:
        one_hot = (labels == np.arange(len(self.languages))[:, None]).astype(float)
        observed = (one_hot[:, :-1] * ~is_start[1:]) @ one_hot[:, 1:].T
        self.transitions[:] = np.log(
            (observed + 1) / (observed + 1).sum(axis=1, keepdims=True)
        )
        parameters = (self.weights, self.transitions)
        squared_grad_sums = [np.ones_like(param) for param in parameters]
        for _ in range(training.epochs):
            lattice = Lattice(
                features.scores(self.weights).take(word_ids, axis=1),
                is_start,
                self.transitions,
            )
            errors = [
                np.bincount(word_ids, row, features.count)
                for row in one_hot - lattice.marginals()
            ]
            gradients = (
                features.totals(errors, self.weights.shape[1]),
                observed - lattice.expected_transitions(),
            )
            for param, gradient, squared_grad_sum in zip(
                parameters, gradients, squared_grad_sums
            ):
                gradient -= training.penalty * param
                squared_grad_sum += gradient**2
                param += training.step_size * gradient / np.sqrt(squared_grad_sum)


class _SparseFeatures(NamedTuple):
    """A sparse word-by-feature matrix for ``count`` distinct words, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    count: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        label_scores = [
            np.bincount(self.rows, row.take(self.columns), self.count)
            for row in weights
        ]
        return np.reshape(label_scores, (len(weights), self.count))

    def totals(self, word_values: Sequence[np.ndarray], n_features: int) -> np.ndarray:
        return np.stack(
            [
                np.bincount(self.columns, row.take(self.rows), n_features)
                for row in word_values
            ]
        )


class _Vocabulary:
    """Dictionary-encode the words in a batch of texts so that features are computed once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        self.text = normalize_texts(texts)
        self.words = find_words(self.text, LETTERS)
        self.firsts, self.codes = arrays.distinct(self.words.hashes.values)

    def features(self, lexicons: Lexicons) -> _SparseFeatures:
        starts = self.words.starts[self.firsts]
        ends = self.words.ends[self.firsts]
        words = RaggedArray.cut_from(self.text.values, starts, ends - starts)
        windows = arrays.eight_bytes(words.values).astype(np.uint64)
        rows = words.owners
        remaining = words.remaining
        templates = [
            *(
                (size, words.offsets[:-1][words.lengths >= size])
                for size in AFFIX_BYTES
            ),
            *((size, np.flatnonzero(remaining == size)) for size in AFFIX_BYTES),
            *((size, np.flatnonzero(remaining >= size)) for size in NGRAM_BYTES),
        ]
        matched_rows, entries = arrays.find_matching_indices(
            lexicons.words, self.words.hashes.values[self.firsts]
        )
        coordinates = [(matched_rows, 2**FEATURE_BITS + lexicons.labels[entries])]
        for (size, positions), multiplier in zip(
            templates, arrays.hash_multipliers(len(templates))
        ):
            hashed = (
                windows[positions] >> 64 - 8 * size
            ) * multiplier >> 64 - FEATURE_BITS
            coordinates.append((rows[positions], hashed.astype(np.int64)))
        return _SparseFeatures(*map(np.concatenate, zip(*coordinates)), len(starts))

    def code_points(self, offsets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Convert byte offsets in the concatenated texts to code point offsets within each text."""
        continuations = np.flatnonzero(self.text.values & 0xC0 == 0x80)
        starts = self.text.offsets[rows]
        return (
            offsets
            - starts
            - np.searchsorted(continuations, offsets)
            + np.searchsorted(continuations, starts)
        )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_documents(docs: DataFrame, training: TrainingConfig) -> pa.Table:
    labelled = docs.select(
        F.col(LANGUAGE).cast("string"),
        valid_utf8_text().alias(TEXT),
        F.xxhash64(DOC_ID, TEXT, F.lit(training.seed)).alias("draw"),
    ).dropna(subset=LANGUAGE)
    # Prefilter to each language's lowest hashes so the ranking window stays small regardless of its document count.
    doc_counts = Lookup.of(
        labelled.groupBy(LANGUAGE).agg(F.count("*").alias("documents")), LANGUAGE
    )
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("documents")
    labelled = join_lookups(labelled, doc_counts).filter(
        expected_rank <= OVERSAMPLING_FACTOR * training.documents_per_language
    )
    start = (
        F.pmod(
            "draw", F.greatest(F.length(TEXT) - training.excerpt_chars, F.lit(0)) + 1
        ).cast("int")
        + 1
    )
    excerpts = labelled.withColumn(
        TEXT, F.substring(TEXT, start, training.excerpt_chars)
    )
    rank = F.row_number().over(Window.partitionBy(LANGUAGE).orderBy("draw"))
    ranked = excerpts.filter(_has_letter(F.col(TEXT))).withColumn("rank", rank)
    sampled = ranked.filter(F.col("rank") <= training.documents_per_language).orderBy(
        "rank", LANGUAGE
    )
    return sampled.limit(training.max_documents).toArrow()


def _build_lexicons(excerpts: RaggedArray, labels: np.ndarray) -> Lexicons:
    labels = labels[excerpts.owners]
    order = np.lexsort((labels, excerpts.values))
    runs = arrays.run_offsets(excerpts.values[order], labels[order])
    frequent_indices = order[runs[:-1][np.diff(runs) >= LEXICON_EXCERPTS]]
    return Lexicons(excerpts.values[frequent_indices], labels[frequent_indices])


def _simulate_code_switching(
    excerpt_ids: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of words. Return the word permutation and a mask of sequence starts in the permuted order."""
    rng = np.random.default_rng(training.seed)
    segment_ids = np.cumsum(rng.random(len(excerpt_ids)) < 1 / training.run_words)
    runs = RaggedArray(
        np.arange(len(excerpt_ids)), arrays.run_offsets(excerpt_ids, segment_ids)
    )
    runs = runs.take(rng.permutation(len(runs)))
    return runs.values, arrays.is_run_start(runs.owners // training.runs_per_sequence)
