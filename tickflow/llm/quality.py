"""Text quality scoring with the convolutional network in :mod:`tickflow.llm.byte_network`.

The network is trained on a bounded sample of labelled documents. Its 28 kB of weights are then shipped in the task
closure, and each full text is scored map-side, without a shuffle. A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct

from tickflow.llm import byte_network
from tickflow.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from tickflow.llm.batches import annotate
from tickflow.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    PADDING,
    split_into_chunks,
)
from tickflow.llm.learning import Weights, minimise_with_adam
from tickflow.llm.sampling import draw_sample
from tickflow.session import materialise


@dataclass(frozen=True)
class QualitySettings:
    """Sampling and training settings for the quality classifier.

    The sample holds up to ``sample_documents`` documents, each with up to ``sample_chunks`` evenly spaced chunks (at
    most 32 MB by default). Each training step draws ``batch_documents`` documents and ``batch_chunks`` chunks of each.
    A ``shortened_share`` fraction of them is randomly truncated, so that a text is not rejected just for being short.
    """

    sample_documents: int = 4096
    sample_chunks: int = 32
    steps: int = 800
    batch_documents: int = 48
    batch_chunks: int = 2
    shortened_share: float = 0.15
    learning_rate: float = 0.01
    seed: int = 0


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, settings: QualitySettings
) -> pa.Table:
    """Collect the ``label`` and ``chunks`` of the labelled documents with the smallest id hashes."""
    avg_labels = (
        labels.where(col("quality").between(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = avg_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = materialise(
        draw_sample(matched_labels, settings.sample_documents, settings.seed, "doc_id")
    )

    def sample_chunks_evenly(texts: pa.Array):
        chunks, counts = split_into_chunks(Ragged.of_bytes(texts))
        sizes = np.minimum(counts, settings.sample_chunks)
        indices = (
            concat_ranges(np.zeros_like(sizes), sizes)
            * counts.repeat(sizes)
            // sizes.repeat(sizes)
        )
        chunks = chunks[lengths_to_offsets(counts)[:-1].repeat(sizes) + indices]
        return [
            Ragged(chunks.ravel(), lengths_to_offsets(sizes * CHUNK_BYTES)).to_binary()
        ]

    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    chunked = annotate(texts, "text", sample_chunks_evenly, "chunks binary").drop(
        "text"
    )
    # Ids are not necessarily unique, so deduplicate to one row per id.
    return (
        chunked.groupBy("doc_id", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("doc_id")
    )


@dataclass(frozen=True)
class QualityClassifier:
    weights: Weights

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityClassifier":
        """Train on ``labels`` (``doc_id``, ``quality`` from 0 to 1). Training is deterministic.

        Labels that are null or out of range, or whose id is null or matches no document, are ignored. Multiple labels
        for an id are averaged and paired with one of its rows. Without labels, the classifier scores every text 0.5.
        """
        rng = np.random.default_rng(settings.seed)
        weights = byte_network.init_weights(rng)
        sample = _sample_labelled_documents(documents, labels, settings)
        if not len(sample):
            return cls(weights)
        packed = Ragged.of_bytes(sample["chunks"])
        targets = sample["label"].to_numpy()
        chunks = packed.values.reshape(-1, CHUNK_BYTES)
        offsets = packed.offsets // CHUNK_BYTES
        counts = np.full(settings.batch_documents, settings.batch_chunks)

        def compute_batch_gradients(current_weights: Weights) -> Weights:
            doc_idx = rng.integers(len(targets), size=len(counts))
            chunk_idx = rng.integers(
                offsets[doc_idx].repeat(counts), offsets[doc_idx + 1].repeat(counts)
            )
            is_truncated = rng.random(len(doc_idx)) < settings.shortened_share
            lengths = np.where(
                is_truncated,
                rng.integers(2 * FILTER_BYTES, CHUNK_BYTES, len(doc_idx)),
                CHUNK_BYTES,
            )
            batch = np.where(
                np.arange(CHUNK_BYTES) < lengths.repeat(counts)[:, None],
                chunks[chunk_idx],
                PADDING,
            )
            return byte_network.gradients(
                current_weights, batch, counts, targets[doc_idx]
            )

        return cls(
            minimise_with_adam(
                weights, compute_batch_gradients, settings.steps, settings.learning_rate
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of quality 1. Null and empty texts are scored as one chunk of padding."""
        weights = self.weights

        def score_batch(texts: pa.Array):
            return [
                byte_network.probabilities(
                    weights, *split_into_chunks(Ragged.of_bytes(texts))
                )
            ]

        return annotate(documents, "text", score_batch, "score double")

    def keep_good(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving the input schema."""
        scored = self.score(documents.select("text", struct("*").alias("row")))
        return scored.where(col("score") >= threshold).select("row.*")
