"""Score documents with an n-gram model trained on the corpus itself, at any corpus size.

The model is unpruned and stays distributed. Documents are hash-partitioned into blocks. Each block
counts its n-grams, fetches their corpus-wide totals (``tallies``), builds the part of the
``backoff_automaton`` reachable from its texts, and runs the texts through it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.columns import column
from landfall.llm.arrays import lengths_to_offsets, stable_argsort, totals
from landfall.llm.backoff_automaton import END, BackoffAutomaton, Ngrams, Smoothing
from landfall.llm.frames import (
    compress_text,
    decompress_texts,
    iter_batch_slices,
    text_column,
    with_duplicate_index,
)
from landfall.llm.tallies import PACKET_SCHEMA, DistributedCounter
from landfall.llm.texts import TextBatch

_SCORES_SCHEMA = "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(
    docs: DataFrame,
    held_out: Column,
    smoothing: Smoothing = Smoothing(),
    key: str = "doc_id",
    text: str = "text",
    block_bytes: int = 8 * 1024**2,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, and score every row.

    Texts are split on ASCII whitespace, A-Z is lower-cased and an end token is appended, so an empty
    text has one token. Tokens and n-grams are identified by 63-bit hashes. Returns ``key``, ``held_out`` and

    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total tokens in the training set)
    - ``base_score`` and ``score``: the text's log10 probability under the unigram model and the full model

    Every duplicate row counts in training. With no training rows, all words are out of vocabulary and
    scores are 0. Task memory is about 30 times ``block_bytes``; results do not depend on that setting.
    """
    total_bytes = (
        docs.agg(
            F.sum(F.coalesce(F.octet_length(text_column(text)), F.lit(0)) + 16)
        ).first()[0]
        or 0
    )
    min_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    counter = DistributedCounter.among(min_blocks, max_fan_out)
    projected = docs.select(
        column(key), held_out.eqNullSafe(True), text_column(text)
    ).toDF("id", "held_out", "text")
    block_id = (
        F.pmod(F.xxhash64("id", "text", "copy"), F.lit(counter.blocks))
        .cast("int")
        .alias("block")
    )
    bucketed_docs = with_duplicate_index(projected, "id").select(
        block_id, "id", "held_out", compress_text(F.col("text")).alias("text")
    )
    blocks = counter.by_block(bucketed_docs)

    def count_ngrams(rows: pa.Table) -> pa.Table:
        ngrams, _ = _build_ngrams(rows, smoothing.order)
        sort_order = stable_argsort(ngrams.key)
        return counter.packets(
            rows["block"][0].as_py(), ngrams.key[sort_order], ngrams.count[sort_order]
        )

    def score_block(rows: pa.Table, global_counts: pa.Table) -> pa.Table:
        ngrams, bounds = _build_ngrams(rows, smoothing.order)
        counts = np.empty_like(ngrams.count)
        counts[stable_argsort(ngrams.key)], n_distinct = counter.totals(global_counts)
        automaton = BackoffAutomaton(ngrams, counts, n_distinct, smoothing)
        token_ids = ngrams.stream[1:]
        return pa.table(
            {
                "id": rows["id"],
                "held_out": rows["held_out"],
                "n_tokens": np.diff(bounds),
                "n_known": totals((counts[ngrams.orders[0]] > 0)[token_ids], bounds),
                "train_tokens": np.full(len(rows), counts[0]),
                "base_score": totals(automaton.unigram_weight[token_ids], bounds),
                "score": totals(automaton.traverse(token_ids), bounds),
            }
        )

    global_counts = counter.answer(blocks.applyInArrow(count_ngrams, PACKET_SCHEMA))
    schema = (
        f"id {bucketed_docs.schema['id'].dataType.simpleString()}, {_SCORES_SCHEMA}"
    )
    return (
        blocks.cogroup(counter.by_block(global_counts))
        .applyInArrow(score_block, schema)
        .withColumnRenamed("id", key)
    )


def _build_ngrams(rows: pa.Table, order: int) -> tuple[Ngrams, np.ndarray]:
    """Return a block's n-grams and the token offsets that delimit its texts."""
    tokens, lengths = [np.array([END])], []
    for row_slice in iter_batch_slices(rows["text"]):
        batch = TextBatch(decompress_texts(rows["text"][row_slice]), lower=True)
        words = batch.words()
        tokens.append(np.insert(batch.hashes(words), words.bounds[1:], END))
        lengths.append(words.counts + 1)
    n_tokens = np.concatenate(lengths)
    is_training = np.append(False, np.repeat(~rows["held_out"].to_numpy(), n_tokens))
    return Ngrams(np.concatenate(tokens), is_training, order), lengths_to_offsets(
        n_tokens
    )
