"""Score document quality with a factorisation machine (Rendle, 2010).

Each feature has a linear weight and a latent vector, and the interaction of two features is the
inner product of their vectors. The sum over all pairs is half of (sum of vectors)^2 - sum of
(vector^2), so scoring a document is linear in its number of features.

Training runs on the executors: each epoch makes one pass over every shard of the sample, then
averages the shards' parameters (McDonald et al., 2010). Rows are scored independently, with no
shuffle and no dependence on document ids. Null text is scored as empty text, and null metadata is
treated as a separate category.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log1p, pmod, rint, signum, xxhash64
from pyspark.sql.types import NumericType

from daybook.llm.batches import chunked_udf, list_array, run_starts
from daybook.llm.labelled import sample_labelled_documents
from daybook.llm.quality_features import STRUCTURE_SLOTS, Features, extract_features
from daybook.scratch import materialize, scratch_scope

_ROWS_PER_SHARD = 4_000
_BATCH_ROWS = 64
_LEARNING_RATE = 0.5
# Clip the gradient norm: text statistics occur in every row, so their interactions can diverge.
_MAX_GRADIENT = 0.25
# Weight decay for the linear weights and the latent vectors, respectively.
_DECAY = (1e-3, 1e-2)


@dataclass(frozen=True)
class QualityModel:
    """A factorisation machine with one `parameters` row per feature: weight, then latent vector.

    No intercept is needed because the knot values of each statistic sum to 1.
    """

    parameters: np.ndarray
    metadata: Sequence[str] = ()

    def features(self, texts: pa.Array, metadata: pa.Array) -> Features:
        return extract_features(texts, metadata, len(self.parameters) - STRUCTURE_SLOTS)

    def probabilities(self, features: Features) -> np.ndarray:
        return _forward(self.parameters, features)[0]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `quality` column with the probability that each document is high quality."""

    def score(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(model.features(texts, metadata)))

    metadata_hashes = _metadata_hashes(docs, model.metadata)
    return docs.withColumn(
        "quality", chunked_udf(score, "double")("text", metadata_hashes)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_rows: int = 24_000,
    n_hash_buckets: int = 1 << 15,
    rank: int = 4,
    epochs: int = 8,
) -> QualityModel:
    """Train a model on the documents in `labels (doc_id, label)`, where 1 means high quality.

    If there are no valid labels, the model scores every document at about 0.5.

    Args:
        metadata: columns of `docs` to use as features. Numbers are bucketed by order of magnitude.
        max_rows: limit on the labelled documents read; see `sample_labelled_documents`.
        n_hash_buckets: number of feature hashing buckets for words and metadata.
        rank: dimension of each feature's latent vector.
    """
    initial_params = np.random.default_rng(0).normal(
        0, 0.01, (STRUCTURE_SLOTS + n_hash_buckets, 1 + rank)
    )
    initial_params[:, 0] = 0
    model = QualityModel(initial_params, tuple(metadata))
    with scratch_scope():
        metadata_hashes = _metadata_hashes(docs, metadata).alias("tags")
        sample = sample_labelled_documents(docs, labels, max_rows, [metadata_hashes])
        examples = materialize(
            sample.select(
                "doc_id", "label", _extract_feature_lists(model).alias("features")
            ).select("doc_id", "label", "features.*")
        )
        n_shards = math.ceil(examples.count() / _ROWS_PER_SHARD)
        for epoch in range(epochs if n_shards else 0):
            model = replace(
                model, parameters=_train_epoch(examples, model, n_shards, epoch)
            )
    return model


def _metadata_hashes(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = signum(value) * rint(log1p(F.abs(value.cast("double"))))
        return xxhash64(lit(name), value)

    return array(*map(hash_column, columns)).cast("array<bigint>")


def _extract_feature_lists(model: QualityModel) -> Column:
    def extract(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows, slots, values = model.features(texts, metadata)
        offsets = np.append(run_starts(rows), len(rows))
        list_arrays = [list_array(slots, offsets), list_array(values, offsets)]
        return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])

    return chunked_udf(extract, "struct<slots: array<int>, values: array<float>>")(
        "text", "tags"
    )


def _train_epoch(
    examples: DataFrame, model: QualityModel, n_shards: int, epoch: int
) -> np.ndarray:
    """Run SGD per shard and average the results. Small shards repeat batches to equalise steps."""
    learning_rate = _LEARNING_RATE / math.sqrt(1 + epoch)

    def train_shard(shard: pa.Table) -> pa.Table:
        parameters = model.parameters.copy()
        batches = shard.sort_by("turn").to_batches(_BATCH_ROWS)
        for batch in islice(
            cycle(batches), max(len(batches), _ROWS_PER_SHARD // _BATCH_ROWS)
        ):
            rows = np.repeat(
                np.arange(len(batch)), pc.list_value_length(batch["slots"]).to_numpy()
            )
            features = Features(
                rows, *(batch[c].flatten().to_numpy() for c in ("slots", "values"))
            )
            _gradient_step(
                parameters, features, batch["label"].to_numpy(), learning_rate
            )
        return pa.table({"parameters": [parameters.tobytes()]})

    shuffle_key = xxhash64("doc_id", lit(epoch))
    sharded = examples.withColumns(
        {"turn": shuffle_key, "shard": pmod(shuffle_key, lit(n_shards))}
    )
    trained = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "parameters binary")
        .collect()
    )
    shard_params = [np.frombuffer(row.parameters) for row in sorted(trained)]
    return np.mean(shard_params, axis=0).reshape(model.parameters.shape)


def _forward(parameters: np.ndarray, features: Features) -> tuple[np.ndarray, ...]:
    """Return each row's probability and latent vector sum, and each entry's scaled vector."""
    starts = run_starts(features.rows)
    scaled = parameters[features.slots] * features.values[:, None]
    totals = np.add.reduceat(scaled, starts)
    vectors, sums = scaled[:, 1:], totals[:, 1:]
    sum_of_squares = np.add.reduceat(np.einsum("ij,ij->i", vectors, vectors), starts)
    logits = totals[:, 0] + ((sums**2).sum(axis=1) - sum_of_squares) / 2
    return 0.5 + 0.5 * np.tanh(logits / 2), sums, vectors


def _gradient_step(
    parameters: np.ndarray, features: Features, labels: np.ndarray, learning_rate: float
) -> None:
    """Apply one in-place SGD step on the log loss, updating only the features in the batch."""
    probabilities, sums, vectors = _forward(parameters, features)
    linear_grad = (
        (probabilities - labels)[features.rows] * features.values / _BATCH_ROWS
    )
    entry_grads = linear_grad[:, None] * np.column_stack(
        [np.ones(len(linear_grad)), sums[features.rows] - vectors]
    )
    active_slots, inverse = np.unique(features.slots, return_inverse=True)
    slot_grads = np.column_stack(
        [np.bincount(inverse, column) for column in entry_grads.T]
    )
    slot_grads /= max(np.linalg.norm(slot_grads) / _MAX_GRADIENT, 1)
    decay = np.array([_DECAY[0]] + [_DECAY[1]] * vectors.shape[1])
    parameters[active_slots] -= learning_rate * (
        slot_grads + decay * parameters[active_slots]
    )
