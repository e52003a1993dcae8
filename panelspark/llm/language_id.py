"""Word-based language identification with backoff to character n-grams.

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
over its known n-grams of the highest order that has any (Jauhiainen, Lindén and Jauhiainen, "HeLI, a word-based
backoff method for language identification", 2016). Words are lowercased runs of letters and their combining marks.

Every task holds the model in memory, so it is fitted on a bounded sample of the labelled texts. All words and n-grams
in that sample are kept.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    CHUNK_BYTES,
    hash_texts,
    hash_windows,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_offsets,
    split_words,
    iter_text_chunks,
)
from panelspark.llm.frames import resolve_column
from panelspark.sources.tables import literal_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SAMPLE_BYTES = 32 << 20

# Texts are sampled in hash buckets of exponentially growing size, so some buckets fit the budget at any corpus size.
_SAMPLE_BUCKETS_PER_DOUBLING = 8
_MAX_SAMPLE_BUCKETS = 64 * _SAMPLE_BUCKETS_PER_DOUBLING

# A feature's order is its n-gram length. This value marks whole-word features.
_WORD_FEATURE_ORDER = 0

# A feature unseen in a language gets the model's lowest log frequency minus this penalty.
_UNSEEN_FEATURE_PENALTY = 1.0

# Backoff expands each letter into one entry per language, so words are processed in chunks of this many bytes.
_BACKOFF_BYTES = 64 << 10


def _to_valid_utf8(docs: DataFrame, text_column: str) -> Column:
    return F.make_valid_utf8(resolve_column(docs, text_column).cast("string"))


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"(?:^\pM|[^\pL\pM])\PL*", " ")
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of one order and each feature's word index. Words are space-padded for orders above 1."""
    if order == _WORD_FEATURE_ORDER:
        return hash_texts(words).view(np.int64), np.arange(len(words))
    padding = " " if order > 1 else ""
    joined = (
        padding + (2 * padding).join(words.to_numpy(zero_copy_only=False)) + padding
    )
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2 * len(padding))
    counts = np.maximum(np.diff(offsets) - order + 1, 0)
    hashes = hash_windows(np.frombuffer(joined.encode("utf-32-le"), "<u4"), order)
    return hashes[ranges(offsets[:-1], counts)].view(
        np.int64
    ), offsets_to_parent_indices(lengths_to_offsets(counts))


class _FeatureTable:
    """Lookup from each known feature of one order to its languages and its gain in each over the unseen-feature score."""

    def __init__(self, entries: pa.Table, languages: list[str]):
        entries = entries.sort_by([("key", "ascending"), ("language", "ascending")])
        keys = entries["key"].to_numpy()
        counts = entries["n"].to_numpy()
        self.n_languages = len(languages)
        self.offsets = run_offsets(keys)
        self.keys = pd.Index(keys[self.offsets[:-1]])
        self.languages = (
            pd.Index(languages)
            .get_indexer(entries["language"].to_numpy())
            .astype(np.int16)
        )
        log_freqs = np.log(counts / np.bincount(self.languages, counts)[self.languages])
        self.gains = (
            log_freqs - log_freqs.min(initial=0) + _UNSEEN_FEATURE_PENALTY
        ).astype(np.float32)

    def mean_gains(
        self, keys: np.ndarray, word_idx: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if the word has none."""
        feature_idx = self.keys.get_indexer(keys)
        feature_idx, word_idx = (
            feature_idx[feature_idx >= 0],
            word_idx[feature_idx >= 0],
        )
        counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entries = ranges(self.offsets[feature_idx], counts)
        flat_idx = (
            np.repeat(word_idx * self.n_languages, counts) + self.languages[entries]
        )
        sums = np.bincount(
            flat_idx, self.gains[entries], n_words * self.n_languages
        ).reshape(n_words, self.n_languages)
        return sums / np.maximum(np.bincount(word_idx, minlength=n_words), 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: its languages in tie-break order, and one feature table per n-gram order, in backoff order."""

    languages: list[str]
    frequencies: dict[int, _FeatureTable]

    def word_gains(self, words: pa.Array) -> np.ndarray:
        """Return each word's gain per language, using the first order in which the word has a known feature."""
        gains = np.zeros((len(words), len(self.languages)))
        unknown = np.arange(len(words))
        for order, table in self.frequencies.items():
            gains[unknown] = table.mean_gains(
                *_extract_features(words.take(unknown), order), len(unknown)
            )
            unknown = unknown[~gains[unknown].any(axis=1)]
        return gains

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        vocabulary, words, offsets = _tokenize(texts)
        n_words = np.diff(offsets)
        if self.languages and len(words):
            has_words = n_words > 0
            gains = np.vstack(
                [
                    self.word_gains(chunk)
                    for _, chunk in iter_text_chunks(vocabulary, _BACKOFF_BYTES)
                ]
            )
            starts = offsets[:-1][has_words]
            n_words = n_words[has_words]
            logits = np.column_stack(
                [np.add.reduceat(column[words], starts) for column in gains.T]
            )
            n_known = np.add.reduceat(gains.any(axis=1)[words], starts, dtype=np.int64)

            # Words are not independent, so divide the logits by the square root of the word count.
            odds = np.exp(
                (logits - logits.max(axis=1, keepdims=True)) / np.sqrt(n_words)[:, None]
            )
            labels[has_words] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[has_words] = n_known / n_words / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["language"].dictionary_encode()
        for rows, chunk in iter_text_chunks(batch["text"]):
            vocabulary, words, offsets = _tokenize(chunk)
            languages = np.repeat(
                labels.indices[rows].to_numpy().astype(np.int64), np.diff(offsets)
            )
            pairs, counts = np.unique(languages << 32 | words, return_counts=True)
            columns = [
                labels.dictionary.take(pairs >> 32),
                vocabulary.take(pairs & 0xFFFFFFFF),
                counts,
            ]
            yield pa.record_batch(columns, names=["language", "word", "n"])


def _count_features(labelled: DataFrame, orders: list[int]) -> DataFrame:
    """Return counts as ``language, order, key, n``. N-grams are extracted once per distinct word, not per occurrence."""

    def count_batch_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["language"].unique():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                for order in orders:
                    keys, word_idx = _extract_features(language_rows["word"], order)
                    key_idx, keys = pd.factorize(keys)
                    counts = np.bincount(
                        key_idx, language_rows["n"].to_numpy()[word_idx]
                    ).astype(np.int64)
                    columns = [
                        pa.repeat(language, len(keys)),
                        np.full(len(keys), order),
                        keys,
                        counts,
                    ]
                    yield pa.record_batch(
                        columns, names=["language", "order", "key", "n"]
                    )

    word_counts = labelled.mapInArrow(
        _count_words, "language string, word string, n long"
    )
    word_counts = word_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
    features = word_counts.mapInArrow(
        count_batch_features, "language string, order long, key long, n long"
    )
    return features.groupBy("language", "order", "key").agg(F.sum("n").alias("n"))


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample whole rows by text hash, giving each language an equal share of the byte budget."""
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1).cast("double")
    bucketed = labelled.withColumn(
        "lot", F.floor(F.log2(text_hash + 1) * _SAMPLE_BUCKETS_PER_DOUBLING)
    )
    bucket_sizes = bucketed.groupBy("language", "lot").agg(
        F.sum(F.octet_length("text")).alias("n_bytes")
    )
    buckets = sorted(bucket_sizes.take(MAX_LANGUAGES * _MAX_SAMPLE_BUCKETS + 1))
    by_language = [
        list(group) for _, group in groupby(buckets, key=lambda bucket: bucket.language)
    ]
    if len(by_language) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")

    # Process the smallest languages first, so their unused budget carries over to the larger ones.
    by_language.sort(key=lambda group: sum(bucket.n_bytes for bucket in group))
    selected, remaining_bytes = [], sample_bytes
    for i, group in enumerate(by_language):
        quota = remaining_bytes // (len(by_language) - i)
        within_quota = []
        n_bytes = 0
        for bucket in group:
            if n_bytes + bucket.n_bytes <= quota:
                within_quota.append(bucket)
                n_bytes += bucket.n_bytes
        selected += within_quota or [min(group, key=lambda bucket: bucket.n_bytes)]
        remaining_bytes -= n_bytes
    selected_df = literal_table(
        labelled.sparkSession,
        (bucket.asDict() for bucket in selected),
        "language string, lot long",
    )
    return bucketed.join(
        F.broadcast(selected_df), ["language", "lot"], "left_semi"
    ).drop("lot")


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    max_order: int = 4,
    sample_bytes: int = SAMPLE_BYTES,
) -> LanguageModel:
    """Fit word frequencies, and n-gram frequencies up to ``max_order``, on rows with a non-null text and label.

    All such rows are used if their texts total at most ``sample_bytes``. Otherwise whole rows are sampled up to that
    budget, evenly across languages and independently of the table's partitioning. A language exceeds its quota only if
    its smallest hash bucket does. Duplicate rows are sampled together, and each is counted. An empty table gives a
    model with no languages.
    """
    orders = [_WORD_FEATURE_ORDER, *range(max_order, 0, -1)]
    labelled = docs.select(
        resolve_column(docs, label_column).cast("string"),
        _to_valid_utf8(docs, text_column),
    )
    counts = _count_features(
        _sample_per_language(labelled.toDF("language", "text").dropna(), sample_bytes),
        orders,
    ).toArrow()
    languages = sorted(counts["language"].unique().to_pylist())
    counts_by_order = {
        order: counts.filter(pc.equal(counts["order"], order)) for order in orders
    }
    return LanguageModel(
        languages,
        {
            order: _FeatureTable(entries, languages)
            for order, entries in counts_by_order.items()
        },
    )


def _language_prediction_column(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    # Every word in a chunk is scored for every language, so use smaller chunks when there are many languages.
    chunk_bytes = CHUNK_BYTES // (len(model.languages) // 32 + 2)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return predict_language(_to_valid_utf8(docs, text_column))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns, using only each row's own full text.

    ``score``, from 0 to 1, is the predicted language's posterior times the fraction of words with a known feature. Null
    texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to the
    first language in sort order. Duplicate rows get identical results, and an empty table stays empty.
    """
    prediction = _language_prediction_column(docs, model, text_column)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Rows are returned unchanged. Null texts and texts without letters are dropped. Duplicate rows are kept or dropped
    together, and an empty table stays empty.
    """
    prediction = _language_prediction_column(docs, model, text_column)
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.where(
        prediction["lang_pred"].isin(sorted(allowed_languages))
        & (prediction["score"] >= min_score)
    )
