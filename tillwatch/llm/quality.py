"""Classify text quality with weak supervision instead of manual labels.

Overlapping heuristic labelling functions vote on every document, and a label model combines their votes. Its
posterior probabilities train a linear classifier over hashed features, which can also score documents on which
every heuristic abstains.
"""

import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, size, xxhash64

from tillwatch.folders import Folder
from tillwatch.llm.batches import iter_text_slices
from tillwatch.llm.label_model import (
    Labeller,
    LabelModel,
    fit_label_model,
    sigmoid,
    build_votes,
)
from tillwatch.llm.words import SIGNALS, CharacterTable, WordBatch
from tillwatch.scratch import materialize
from tillwatch.session import limit_arrow_batch_size, workload_defaults

# Low-quality text takes many unrelated forms, so a positive vote needs evidence of prose, not just one absent defect.
_IS_PROSE_CONDITION = "plain_share >= 0.7 AND stutter_share < 0.1"

LABELLERS = (
    Labeller("few plain words", bad="plain_share < 0.65 AND words > 3"),
    Labeller("symbols", bad="symbol_share > 0.3"),
    Labeller("words without letters", bad="letterless_share > 0.3 AND words > 3"),
    Labeller("capitals", bad="capitals_share > 0.4"),
    Labeller("exclamations", bad="exclaimed_share > 0.3"),
    Labeller("stutter", bad="stutter_share > 0.25 AND words > 3"),
    Labeller(
        "few different words",
        bad="words * (1 - repeated_word_share) < least(0.6 * words, 2 * sqrt(words))",
    ),
    Labeller("repeated phrases", bad="repeated_phrase_share > 0.5"),
    Labeller(
        "function words",
        bad="function_share < 0.03 AND words >= 40",
        good=f"function_share BETWEEN 0.1 AND 0.7 AND {_IS_PROSE_CONDITION}",
    ),
    Labeller(
        "sentences",
        bad="sentence_share < 0.005 AND words >= 100",
        good=f"sentence_share >= 0.02 AND {_IS_PROSE_CONDITION}",
    ),
)

_MODEL_FILE = "quality.npz"
_TEXT_BATCH_BYTES = 512 * 1024
_STEPS = 3_000
_BATCH_ROWS = 32
_LEARNING_RATE = 4.0


@dataclass(frozen=True)
class QualitySettings:
    """Training settings for the quality classifier.

    `labellers` are conditions on a text's `SIGNALS`; their accuracies are estimated on all documents.
    The classifier has `buckets` weights and is trained on at most `sample_rows` distinct texts, sampled with `seed`.
    The sample is also capped at `sample_features` features in total, each taking eight bytes.
    """

    labellers: tuple[Labeller, ...] = LABELLERS
    sample_rows: int = 10_000
    sample_features: int = 10_000_000
    buckets: int = 2**18
    seed: int = 0


def _compute_signals(char_table: CharacterTable) -> Column:
    @arrow_udf(", ".join(f"{name} double" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                WordBatch(batch, char_table).signals()
                for batch in iter_text_slices(texts, _TEXT_BATCH_BYTES)
            ]
        )

    return signals_udf("text").alias("signals")


def _build_sparse_features(words: WordBatch, buckets: int) -> pa.Array:
    """Return a sparse vector per text: a list of hash buckets with their counts divided by the text's word count."""
    keys = np.concatenate(
        [words.text * buckets + bucket_ids for bucket_ids in words.features(buckets)]
    )
    keys, counts = np.unique(keys, return_counts=True)
    text_indices, bucket_indices = np.divmod(keys, buckets)
    frequencies = (counts / words.counts[text_indices]).astype(np.float32)
    entries = pa.StructArray.from_arrays(
        [bucket_indices.astype(np.int32), frequencies], ["bucket", "share"]
    )
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(words.counts) + 1)), entries
    )


def _fit_weights(
    features: pa.Array, targets: np.ndarray, settings: QualitySettings
) -> np.ndarray:
    """Fit logistic regression to soft labels using mini-batch SGD with linear learning rate decay."""
    weights = np.zeros(settings.buckets)
    rng = np.random.default_rng(settings.seed)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _STEPS if len(targets) else 0):
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        batch = features.take(batch_indices)
        row_indices = pc.list_parent_indices(batch).to_numpy()
        bucket_indices, frequencies = (
            column.to_numpy() for column in batch.flatten().flatten()
        )
        errors = targets[batch_indices] - sigmoid(
            np.bincount(row_indices, weights[bucket_indices] * frequencies, _BATCH_ROWS)
        )
        np.add.at(
            weights,
            bucket_indices,
            learning_rate / _BATCH_ROWS * errors[row_indices] * frequencies,
        )
    return weights.astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. `labels` holds the estimated accuracies, in labeller order."""

    labels: LabelModel
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`, which must not already contain one."""
        buffer = io.BytesIO()
        np.savez_compressed(buffer, weights=self.weights, **vars(self.labels))
        Folder(spark, path).publish_file(_MODEL_FILE, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        arrays = np.load(io.BytesIO(Folder(spark, path).read_file(_MODEL_FILE)))
        label_model = LabelModel(
            arrays["accuracies"],
            arrays["one_sided"],
            float(arrays["good_share"]),
            int(arrays["rows"]),
        )
        return cls(label_model, arrays["weights"])

    def score(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Add a `quality_score` between 0 and 1 for each `text`, and a `keep` flag for scores of at least `min_score`.

        - Null texts and texts without words score 0. There is no length penalty, and long texts are never truncated.
        - Scores depend only on the text, so ids and duplicate rows have no effect. Empty input gives empty output.
        - Other columns pass through, except that existing columns with the output names are overwritten.
        """
        limit_arrow_batch_size(docs.sparkSession)
        weights = self.weights
        char_table = CharacterTable()

        def score_batch(words: WordBatch) -> np.ndarray:
            return sigmoid(
                words.mean(
                    sum(
                        weights[bucket_ids]
                        for bucket_ids in words.features(len(weights))
                    )
                )
            ) * (words.counts > 0)

        @arrow_udf("double")
        def quality_udf(texts: pa.Array) -> pa.Array:
            batches = iter_text_slices(texts, _TEXT_BATCH_BYTES)
            return pa.array(
                np.concatenate(
                    [score_batch(WordBatch(batch, char_table)) for batch in batches]
                )
            )

        return docs.withColumn("quality_score", quality_udf("text")).withColumn(
            "keep", col("quality_score") >= min_score
        )


def _sample_training_data(
    texts: DataFrame,
    total_rows: int,
    char_table: CharacterTable,
    settings: QualitySettings,
) -> pa.Table:
    """Return `features` and `votes` for a deterministic sample of untruncated texts, within the configured limits."""

    @arrow_udf("array<struct<bucket: int, share: float>>")
    def features_udf(texts: pa.Array) -> pa.Array:
        batches = iter_text_slices(texts, _TEXT_BATCH_BYTES)
        return pa.concat_arrays(
            [
                _build_sparse_features(WordBatch(batch, char_table), settings.buckets)
                for batch in batches
            ]
        )

    sampled_df = materialize(
        texts.withColumn("draw", xxhash64(lit(settings.seed), "text") / 2.0**64 + 0.5)
        .filter(col("draw") * total_rows <= settings.sample_rows)
        .distinct()
        .select(
            "draw", features_udf("text").alias("features"), _compute_signals(char_table)
        )
        .select("draw", "features", "signals.*")
        .select(
            "draw",
            "features",
            size("features").alias("size"),
            build_votes(settings.labellers).alias("votes"),
        )
    )
    size_table = (
        sampled_df.select("draw", "size")
        .orderBy("draw")
        .limit(settings.sample_rows)
        .toArrow()
    )
    draws, sizes = (column.to_numpy() for column in size_table.columns)
    draw_cutoff = float(
        draws[sizes.cumsum() <= settings.sample_features].max(initial=-1)
    )
    return sampled_df.filter(col("draw") <= draw_cutoff).toArrow().sort_by("draw")


def fit_quality_model(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a model to the documents with non-blank `text`. If there are none, it scores every text with words as 0.5."""
    char_table = CharacterTable()
    texts = docs.select("text").filter(col("text").rlike(r"(?U)\S"))
    with workload_defaults(docs.sparkSession):
        label_model = fit_label_model(
            texts.select(_compute_signals(char_table)).select("signals.*"),
            settings.labellers,
        )
    sample = _sample_training_data(texts, label_model.rows, char_table, settings)
    votes = (
        sample["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(settings.labellers))
    )
    weights = _fit_weights(
        sample["features"].combine_chunks(), label_model.posterior(votes), settings
    )
    return QualityModel(label_model, weights)
