"""Extract the main text from web pages.

Pages are split into blocks (:mod:`tickflow.llm.html_blocks`), and a bidirectional LSTM classifies each block
(:mod:`tickflow.llm.block_labeller`). It is trained on a bounded sample of the crawl (:mod:`tickflow.llm.html_examples`).
Its 1 MB of weights is broadcast, so each page is processed in full within its partition, without a shuffle.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tickflow.llm import block_labeller
from tickflow.llm.batches import annotate
from tickflow.llm.block_labeller import Blocks
from tickflow.llm.html_blocks import parse_blocks
from tickflow.llm.html_examples import (
    Example,
    SyntheticPageGenerator,
    labelled_by_markup,
)
from tickflow.llm.learning import Weights, minimise_with_adam
from tickflow.llm.sampling import draw_sample


@dataclass(frozen=True)
class ExtractionSettings:
    """Training settings. The sample is limited to ``sample_pages`` pages of at most ``sample_page_bytes`` each.

    Training uses the sampled pages that can be labelled from their markup, plus ``composed_pages`` synthetic pages
    generated from the sample's words.
    """

    sample_pages: int = 200
    sample_page_bytes: int = 100_000
    composed_pages: int = 1500
    steps: int = 400
    batch_pages: int = 24
    learning_rate: float = 0.02
    seed: int = 0


def _train(examples: list[Example], settings: ExtractionSettings) -> Weights:
    rng = np.random.default_rng(settings.seed)
    encoded = [(Blocks.of([page]), labels) for page, labels in examples]

    def compute_gradients(weights: Weights) -> Weights:
        blocks, labels = zip(
            *(encoded[i] for i in rng.integers(len(encoded), size=settings.batch_pages))
        )
        return block_labeller.gradients(
            weights, Blocks.concatenate(blocks), np.concatenate(labels)
        )

    return minimise_with_adam(
        block_labeller.init_weights(rng),
        compute_gradients,
        settings.steps,
        settings.learning_rate,
    )


@dataclass(frozen=True)
class TextExtractor:
    weights: Weights

    @classmethod
    def fit(
        cls, pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
    ) -> "TextExtractor":
        """Train on the pages with the smallest ``html`` hashes, or on synthetic pages only if the sample is empty."""
        html_df = pages.select("html").where(
            octet_length("html") <= settings.sample_page_bytes
        )
        sampled_rows = draw_sample(
            html_df, settings.sample_pages, settings.seed, "html"
        ).collect()
        return cls.fit_sample([row.html for row in sampled_rows], settings)

    @classmethod
    def fit_sample(
        cls, html_pages: list[str], settings: ExtractionSettings = ExtractionSettings()
    ) -> "TextExtractor":
        sample = [parse_blocks(html) for html in html_pages]
        words = [
            word for page in sample for text in page.texts for word in text.split()
        ]
        generator = SyntheticPageGenerator(words, settings.seed)
        synthetic_examples = [
            generator.example() for _ in range(settings.composed_pages)
        ]
        return cls(
            _train(
                [*filter(None, map(labelled_by_markup, sample)), *synthetic_examples],
                settings,
            )
        )

    def main_texts(self, html_pages: list[str | None]) -> list[str]:
        pages = [parse_blocks(html) for html in html_pages]
        blocks = Blocks.of(pages)
        is_main = np.split(
            block_labeller.logits(self.weights, blocks) > 0,
            blocks.page_lengths.cumsum(),
        )
        return [
            " ".join(compress(page.texts, labels.tolist()))
            for page, labels in zip(pages, is_main)
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add a ``text`` column with the main-text blocks of each full ``html`` page, space-joined in page order.

        The headline counts as main text. Null or empty HTML and pages without main text yield an empty string.
        Malformed HTML is parsed on a best-effort basis. All rows are kept, and no other column is read.
        """
        broadcast_extractor = pages.sparkSession.sparkContext.broadcast(self)

        def extract_batch(html_pages: pa.Array):
            return [broadcast_extractor.value.main_texts(html_pages.to_pylist())]

        return annotate(pages, "html", extract_batch, "text string")
