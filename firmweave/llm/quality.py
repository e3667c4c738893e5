"""Score document quality with a factorisation machine over hashed words, structure and metadata."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firmweave.llm import arrays
from firmweave.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    TrainingConfig,
    train,
)
from firmweave.llm.frames import resolve_labels, texts_of
from firmweave.llm.words import Words, shift_left, window_hashes
from firmweave.sources.scratch import materialize

_SENTENCE_MARKS = b".,;:?'\"()-"
# Byte classes. The fraction of a text's bytes in each class is a feature.
_BYTE_KINDS = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_MARKS,
    bytes(set(string.punctuation.encode()) - set(_SENTENCE_MARKS)),
    b"\n",
    bytes(range(0x80, 0x100)),
)
_SHORT_WORD, _LONG_WORD, _PHRASE = 3, 16, 3
_STRUCTURE_SLOTS = 16

# Scale features so that meaningful differences are on the order of 1.
_SHARE_SCALE, _LOG_SCALE = 4.0, 0.2

_BATCH_BYTES = 1 << 20
_ROW_SHIFT = 44


@dataclass(frozen=True)
class QualityConfig:
    """Feature and training settings for the quality classifier.

    Attributes:
        metadata: Extra feature columns. Numeric columns are log-scaled; others are categorical.
        word_bits: Words are hashed into ``2 ** word_bits`` slots.
        metadata_slots: Number of hash slots for metadata features.
        max_examples: Maximum number of labelled documents to train on, sampled by id hash.
    """

    metadata: tuple[str, ...] = ()
    word_bits: int = 14
    metadata_slots: int = 1024
    max_examples: int = 40_000
    training: TrainingConfig = TrainingConfig()

    @property
    def slots(self) -> int:
        return _STRUCTURE_SLOTS + self.metadata_slots + (1 << self.word_bits)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and its feature configuration."""

    machine: FactorisationMachine
    config: QualityConfig


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

    Label 1 means high quality and takes precedence over a 0 for the same id. Null labels and ids
    are ignored. If there are no labelled documents, the model scores everything as 0.5.
    """
    sample = resolve_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
    sample = sample.orderBy(F.xxhash64("doc_id")).limit(config.max_examples)
    examples = _prepare_inputs(docs, config).join(F.broadcast(sample), "doc_id")

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
            features = extract_features(batch, config)
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "label": batch["label"],
                    "slots": arrays.to_list_array(
                        features.slots.astype(np.int32), features.offsets
                    ),
                    "values": arrays.to_list_array(
                        features.values.astype(np.float32), features.offsets
                    ),
                }
            )

    schema = "id long, label int, slots array<int>, values array<float>"
    features_df = texts_of(examples, "metadata", "label").mapInArrow(
        featurize_batches, schema
    )
    machine = train(materialize(features_df, "examples"), config.slots, config.training)
    return QualityModel(machine, config)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Compute a ``score`` from 0 (worst) to 1 (best) for each (``doc_id``, ``text``, metadata) row.

    Null text is treated as empty, and null or non-finite metadata values are skipped. Text is
    never truncated. ``doc_id`` is passed through, so null and duplicate ids are allowed.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_text_batches(batches, _BATCH_BYTES):
            log_odds = model.machine.log_odds(extract_features(batch, model.config))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": arrays.logistic(log_odds)}
            )

    input_df = texts_of(_prepare_inputs(docs, model.config), "metadata")
    return input_df.mapInArrow(score_batches, "doc_id long, score double")


def extract_features(batch: pa.RecordBatch, config: QualityConfig) -> SparseRows:
    """Build sparse features from (``text``, ``metadata``) rows, summing values that share a slot."""
    words = Words.split(batch["text"])
    hashes = words.hashes()
    doc_indices = arrays.parent_indices(words.offsets)
    word_rows, word_slots, term_counts = _count_row_keys(
        doc_indices, hashes >> 64 - config.word_bits
    )
    structure = _structural_features(words, hashes, doc_indices)
    structure_rows, structure_slots = np.indices(structure.shape).reshape(2, -1)
    metadata = batch["metadata"].flatten()
    feature_groups = [
        (structure_rows, structure_slots, structure.ravel()),
        (
            batch["metadata"].value_parent_indices().to_numpy(),
            _STRUCTURE_SLOTS + metadata.field("slot").to_numpy(),
            metadata.field("value").to_numpy(),
        ),
        (
            word_rows,
            _STRUCTURE_SLOTS + config.metadata_slots + word_slots,
            np.sqrt(term_counts / words.counts[word_rows]),
        ),
    ]
    rows, slots, values = map(np.concatenate, zip(*feature_groups))
    order = np.argsort(rows * config.slots + slots, kind="stable")
    runs = arrays.run_offsets(rows[order], slots[order])
    first_indices = order[runs[:-1]]
    offsets = np.searchsorted(rows[first_indices], np.arange(batch.num_rows + 1))
    return SparseRows(
        slots[first_indices], arrays.row_sums(values[order], runs), offsets
    )


def _count_row_keys(
    rows: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (row, key) pairs and their counts."""
    key_mask = (1 << _ROW_SHIFT) - 1
    packed = np.sort(rows << _ROW_SHIFT | (keys & key_mask).view(np.int64))
    runs = arrays.run_offsets(packed)
    return packed[runs[:-1]] >> _ROW_SHIFT, packed[runs[:-1]] & key_mask, np.diff(runs)


def _structural_features(
    words: Words, hashes: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Compute each text's bias term, length, and byte-class, word-length and repetition ratios."""
    num_docs = len(words.counts)
    remaining = words.remaining()
    lengths = words.ends - words.starts

    def byte_ratio(byte_class: bytes) -> np.ndarray:
        mask = np.frombuffer(
            words.data.translate(bytes(b in byte_class for b in range(256))), bool
        )
        match_offsets = np.searchsorted(np.flatnonzero(mask), words.text_offsets)
        return np.diff(match_offsets) / np.diff(words.text_offsets)

    def count_repeats(ngram_size: int) -> np.ndarray:
        in_bounds = remaining >= ngram_size
        rows, _, ngram_counts = _count_row_keys(
            doc_indices[in_bounds], window_hashes(hashes, ngram_size)[in_bounds]
        )
        return np.bincount(rows, ngram_counts - 1, num_docs)

    equals_next_word = (hashes == shift_left(hashes, 1)) & (remaining > 1)
    word_masks = (lengths <= _SHORT_WORD, lengths >= _LONG_WORD, equals_next_word)
    counts = [
        *(arrays.row_sums(m, words.offsets) for m in word_masks),
        count_repeats(1),
        count_repeats(_PHRASE),
    ]
    ratios = [
        *map(byte_ratio, _BYTE_KINDS),
        *(n / np.maximum(words.counts, 1) for n in counts),
    ]
    base_features = [
        np.ones(num_docs),
        words.counts == 0,
        _LOG_SCALE * np.log1p(words.counts),
    ]
    return np.column_stack(
        [*base_features, *(_SHARE_SCALE * np.sqrt(ratio) for ratio in ratios)]
    )


def _prepare_inputs(docs: DataFrame, config: QualityConfig) -> DataFrame:
    """Select ``doc_id`` and ``text``, and encode ``metadata`` as hashed (slot, value) features."""

    def encode_column(name: str) -> Column:
        if isinstance(docs.select(name).schema[0].dataType, NumericType):
            number = F.col(name).cast("double")
            key = F.lit(None)
            value = _LOG_SCALE * F.signum(number) * F.log1p(F.abs(number))
        else:
            key = F.col(name)
            value = F.when(F.isnotnull(name), 1.0)
        slot = F.pmod(F.xxhash64(F.lit(name), key), F.lit(config.metadata_slots))
        is_finite = F.abs(value) < float("inf")
        return F.when(is_finite, F.struct(slot.alias("slot"), value.alias("value")))

    features = F.array(*map(encode_column, config.metadata)).cast(
        "array<struct<slot:long,value:double>>"
    )
    return docs.select("doc_id", "text", F.array_compact(features).alias("metadata"))
