import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm import plain
from tests.llm.building import documents, generate_text
from tickflow.llm import queries
from tickflow.llm.language_model import LanguageModel, TreeSettings
from tickflow.llm.words import hash_lowercase_words

END = " "


def tokens_of(text):
    return [*plain.split_words(text, lower=True), END]


class ReferenceContextTree:
    """Reference implementation of ``LanguageModel`` that stores all contexts in a dictionary."""

    def __init__(self, texts, settings):
        self.settings = settings
        self.after = defaultdict(Counter)
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        contexts = [context for context in self.after if context]
        self.retained = {
            context
            for context in contexts
            if self.divergence(context) >= settings.min_divergence
        }

    def steps(self, text):
        tokens = [END, *tokens_of(text)]
        return [
            (tuple(tokens[max(pos - self.settings.max_depth, 0) : pos]), tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(self, context, token, left_out=0):
        counts = self.after[context]
        discount = self.settings.discount
        concentration = self.settings.concentration
        count = counts[token] - left_out
        total = self.totals[context] - left_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_weight = concentration + discount * (
            len(counts) - (left_out and count == 0)
        )
        return (
            max(count - discount, 0)
            + backoff_weight * self.probability(context[1:], token, left_out)
        ) / (total + concentration)

    def divergence(self, context):
        return statistics.fmean(
            math.log(
                self.probability(context, token, 1)
                / self.probability(context[1:], token, 1)
            )
            for token in self.after[context].elements()
        )

    def score(self, text):
        log_prob = 0.0
        for history, token in self.steps(text):
            while history and history not in self.retained:
                history = history[1:]
            log_prob += math.log10(self.probability(history, token))
        return log_prob


def expected_unigram_scores(texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, rel=1e-10
        )


def test_word_hashes_are_equal_iff_lowercased_words_are_equal(odd_rows):
    # Cover every word length around the 8-byte boundaries, with a differing character at every position.
    words = [
        "a" * pos + char + "a" * (size - pos)
        for size in range(70)
        for pos in range(size + 1)
        for char in "aAbÄä\0"
    ]
    texts = [text for _, text in odd_rows] + [
        " ".join(words),
        "\n".join(reversed(words)),
        *words[:500],
    ]
    hashes = hash_lowercase_words(pa.array(texts)).to_lists().to_pylist()
    pairs = {
        pair
        for text, row in zip(texts, hashes)
        for pair in zip(plain.split_words(text, True), row, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


@pytest.mark.parametrize(
    "share", [0.002, 1e-9, 3.0], ids=["trunk and branches", "all trunk", "all branches"]
)
def test_scores_match_reference_implementation(spark, share):
    rng = random.Random(9)
    phrases = ["a b c d", "x b c e", "y z b f", "q", "b", "c"]
    texts = [
        " ".join(
            rng.choice([*phrases, generate_text(rng, 1)]) for _ in range(doc_id % 25)
        )
        for doc_id in range(400)
    ]
    settings = TreeSettings(
        broadcast_share=share, concentration=2.0, block_bytes=2_000, bucket_tokens=700
    )
    reference = ReferenceContextTree(texts[:300], settings)
    assert {("a", "b", "c"), ("x", "b", "c")} <= reference.retained and (
        "q",
        "a",
    ) not in reference.retained
    for context in [(), ("b",), ("a", "b", "c")]:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.after[()], "new"]
        ) == pytest.approx(1)

    model = LanguageModel.fit(documents(spark, list(enumerate(texts[:300]))), settings)
    assert model.count_retained() == len(reference.retained)
    scored_rows = (
        model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored_rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-6
    )


def test_rare_context_is_retained_regardless_of_corpus_size(spark):
    predictive_texts = ["red sky at night", "grey sky at dawn"] * 2
    training_texts = [*predictive_texts, *["la " * 1_000] * 250]
    texts = [*predictive_texts, "red sky at dawn"]
    model = LanguageModel.fit(documents(spark, list(enumerate(training_texts))))
    scores = [
        row.score
        for row in model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[0] > scores[-1] + 0.1
    assert scores == pytest.approx(
        list(map(ReferenceContextTree(training_texts, TreeSettings()).score, texts)),
        rel=1e-6,
    )


def get_shuffle_file_sizes(spark):
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ):
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def test_token_history_shuffle_files_are_cleaned_up(spark):
    rng = random.Random(4)
    existing_files = get_shuffle_file_sizes(spark)
    texts = [
        " ".join(f"w{rng.randrange(3_000)}" for _ in range(1_000)) for _ in range(200)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    settings = TreeSettings(bucket_tokens=200_000)
    scored_df = LanguageModel.fit(docs_df.where("doc_id % 7 > 0"), settings).score(
        docs_df
    )
    assert [row.n_tokens for row in scored_df.collect()] == [1_001] * 200
    remaining_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert remaining_bytes < 1.5 * sum(map(len, texts))


def test_fits_and_scores_edge_case_rows(spark, odd_rows):
    docs_df = documents(spark, odd_rows, "Score", "block", "row")
    scored_df = LanguageModel.fit(docs_df).score(docs_df)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "block",
        "row",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    ]
    rows = scored_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    texts = [row.text for row in rows]
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected_unigram_scores(texts, texts)
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert tuple(model.score(documents(spark, [(1, "two words")])).first()) == (
        1,
        "two words",
        3,
        0,
        0.0,
        0.0,
    )
    assert model.score(documents(spark, [])).count() == 0


def test_query_beats_unigram_baseline_on_held_out_documents(
    spark, small_tables, corpus_rows
):
    rows = (
        queries.language_model_scores(spark, small_tables).orderBy("doc_id").collect()
    )
    doc_ids, texts = zip(*sorted(corpus_rows))
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids
    ]
    training_texts = [text for text, row in zip(texts, rows) if not row.held_out]
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in training_texts)
    }
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected_unigram_scores(texts, training_texts)
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    reference = ReferenceContextTree(training_texts, TreeSettings())
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-6
    )
