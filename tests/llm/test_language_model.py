"""Tests that backoff automaton scores match the smoothing formula regardless of partitioning."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm.backoff_automaton import Smoothing
from landfall.llm.language_model import score_documents
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_texts,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted


class ReferenceLanguageModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram[n:]
            for text in texts
            for ngram in self.ngrams(text)
            for n in range(len(ngram))
        )
        self.histories = Counter()
        for ngram, count in self.counts.items():
            self.histories[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = (
            "<a start>",
            *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
            "<an end>",
        )
        return [
            tokens[max(end - self.smoothing.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        history_count = self.histories[ngram[:-1]]
        pseudocount = self.smoothing.added_count
        if len(ngram) == 1:
            return (self.counts[ngram] + pseudocount) / (
                history_count + pseudocount * (len(self.vocabulary) + 1)
            )
        weight = (
            self.smoothing.max_trust
            * history_count
            / (history_count + self.smoothing.half_trust_count)
        )
        return weight * self.counts[ngram] / (history_count or 1) + (
            1 - weight
        ) * self.probability(ngram[1:])

    def scores(self, text):
        ngrams = self.ngrams(text)
        in_vocab_count = sum(ngram[-1:] in self.counts for ngram in ngrams)
        log_probs = (
            math.fsum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return len(ngrams), in_vocab_count, self.histories[()], *log_probs


TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_texts(["a ", "A\n", "b ", "é ", "c d ", "\0"], 200, 100),
    generate_prose(20_000, 1),
    generate_prose(300, 2),
]


@pytest.mark.parametrize(
    ("order", "settings"),
    [(1, {}), (2, {}), (3, {}), (5, {}), (3, {"block_bytes": 6000, "max_fan_out": 3})],
    ids=["unigrams", "bigrams", "trigrams", "5-grams", "several hops"],
)
def test_scores_match_reference_model(frame, order, settings):
    rows = [*enumerate(TEXTS), (None, "no id"), (40, TEXTS[40])]
    smoothing = Smoothing(order, half_trust_count=2)
    is_held_out = {doc_id: doc_id is not None and doc_id % 3 == 2 for doc_id, _ in rows}
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], smoothing
    )
    scores_df = score_documents(
        frame(rows, DOCS_SCHEMA), F.col("doc_id") % 3 == 2, smoothing, **settings
    )
    assert_same_rows(
        scores_df,
        frame(
            [
                (doc_id, is_held_out[doc_id], *reference.scores(text))
                for doc_id, text in rows
            ],
            scores_df.schema,
        ),
    )


@pytest.mark.parametrize(
    "history", [(), ("<a start>",), ("a", "b"), ("never", "a"), ("d", "d")]
)
def test_reference_probabilities_sum_to_one(history):
    reference = ReferenceLanguageModel(TEXTS, Smoothing())
    assert sum(
        reference.probability((*history, word))
        for word in [*reference.vocabulary, "unknown"]
    ) == pytest.approx(1)


def test_shuffling_words_lowers_held_out_score(docs):
    rng = random.Random(0)
    phrases = [" ".join(words(5, seed)) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=20)) for _ in range(100)]
    shuffled_text = " ".join(rng.sample(texts[-1].split(), 100))
    scores_df = score_documents(docs([*texts, shuffled_text]), F.col("doc_id") >= 99)
    original, shuffled = scores_df.filter("held_out").orderBy("doc_id").collect()
    assert (
        original.score > original.base_score == pytest.approx(shuffled.base_score)
        and shuffled.base_score > shuffled.score
    )


def test_scores_are_zero_without_training_rows(docs):
    scores_df = score_documents(docs(["a b", None]), F.lit(True))
    assert collect_sorted(scores_df) == [
        (0, True, 3, 0, 0, 0, 0),
        (1, True, 1, 0, 0, 0, 0),
    ]


def test_texts_are_shuffled_once(spark, sample_dir):
    scores_df = score_documents(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), F.lit(False)
    )
    scores_df.collect()
    plan = get_physical_plan(scores_df).partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan"),
        plan.count("- Exchange"),
        plan.count("ReusedExchange"),
    ) == (1, 3, 1)
