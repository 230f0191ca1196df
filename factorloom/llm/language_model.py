"""Document scoring with an n-gram language model stored in Bloom filters.

Counts come from repeated membership probes (:mod:`~factorloom.llm.count_filter`) and are smoothed
with Witten-Bell interpolation. For a word ``w`` after a context ``h`` that has ``s(h)`` distinct
successors, where ``h'`` is the context without its first word::

    P(w | h) = (c(h w) + s(h) P(w | h')) / (c(h) + s(h))
    P(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))

``N`` is the number of training tokens and ``V`` is the vocabulary size. N-grams are not pruned, so
the model grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.arguments import require_at_least
from factorloom.functions.arrow import from_blobs, prepare_worker, to_blobs
from factorloom.functions.columns import column, total
from factorloom.llm.arrays import offsets, run_sums, assign_shards, count_by_shard
from factorloom.llm.batches import (
    count_groups,
    repartition_round_robin,
    assign_groups,
    get_text_column,
    with_text_fields,
)
from factorloom.llm.count_filter import CountFilter
from factorloom.llm.mapped_broadcast import MappedBroadcast
from factorloom.llm.ngram_counts import (
    MAX_ORDER,
    LookupResult,
    Shard,
    Tokens,
    count_ngrams,
    ngram_lengths,
)
from factorloom.plans.lineage import materialize_and_clean_shuffles

_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_LOOKUP_REQUEST_SCHEMA = (
    "group int, shard int, lower_halves binary, upper_halves binary"
)
_LOOKUP_RESULT_SCHEMA = "group int, shard int, count_levels binary, successor_levels binary, word_counts binary"
# Bytes of text per group. A group's distinct n-grams are looked up in one batch.
_GROUP_BYTES = 2**21
# Each shard lookup task handles roughly as many keys as this many groups request in total.
_GROUPS_PER_PARTITION = 6


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata available to every task."""

    order: int
    coding: CountFilter
    n_shards: int
    n_tokens: int
    n_words: int
    n_bytes: int

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: a DataFrame with one row per Bloom filter shard, plus its metadata."""

    shards: DataFrame
    summary: ModelSummary


def train_language_model(
    docs: DataFrame,
    *,
    order: int = 2,
    coding: CountFilter = CountFilter(),
    shard_bytes: int = 2**23,
    text_col: str = "text",
) -> LanguageModel:
    """Train a model by counting all n-grams of up to ``order`` tokens in each full text.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. A null
    or empty text contributes only that token, and duplicate rows are counted each time. An empty
    input produces an empty model that scores every text as 0.

    Args:
        shard_bytes: bytes of text per shard and n-gram length. Controls task size and the Bloom
            filters' false positive rate, which is about 1 in 500 by default.
    """
    require_at_least(1, order=order, shard_bytes=shard_bytes)
    if order > MAX_ORDER:
        raise ValueError(f"order must be at most {MAX_ORDER}, not {order}")
    texts = docs.select(get_text_column(docs, text_col).alias("text"))
    n_shards = count_groups(texts, shard_bytes) * max(1, order - 1)
    shards = materialize_and_clean_shuffles(
        count_ngrams(texts, order, n_shards, coding)
    )
    n_bytes = sum(
        F.length(name).cast("long")
        for name, dtype in shards.dtypes
        if dtype == "binary"
    )
    totals = shards.agg(total("n_tokens"), total("n_words"), total(n_bytes)).first()
    return LanguageModel(shards, ModelSummary(order, coding, n_shards, *totals))


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    broadcast_bytes: int = 2**28,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score each row of ``docs``, returning only ``id_col`` and the following columns:

    ``n_tokens``, ``n_known``
        the number of tokens in the full text, and how many of them were seen in training;
    ``score``
        the log10 probability of the text under the model;
    ``base_score``
        the log10 probability under ``P(w)`` with exact counts, a baseline that ignores word order.

    A null or empty text is scored as a single end token. Identical texts get identical scores
    regardless of their ids, which may be null or duplicated.

    Args:
        broadcast_bytes: models up to this size are broadcast, which avoids a shuffle. Larger models
            stay distributed and lookup keys are shuffled to their shards. Both strategies produce
            the same scores.
    """
    texts = docs.select(
        column(id_col).alias("id"), get_text_column(docs, text_col).alias("text")
    )
    scorer = (
        _score_by_broadcast
        if model.summary.n_bytes <= broadcast_bytes
        else _score_by_shuffle
    )
    return scorer(texts, model).withColumnRenamed("id", id_col)


def _score_by_broadcast(texts: DataFrame, model: LanguageModel) -> DataFrame:
    spark, summary = texts.sparkSession, model.summary
    # Broadcast each shard separately so this process never holds the whole model in memory.
    broadcasts = {
        row.shard: MappedBroadcast(spark, [row[name] for name in Shard._fields])
        for row in model.shards.toLocalIterator(prefetchPartitions=True)
    }

    def get_shard(shard_id: int) -> Shard:
        empty_arrays = [np.empty(0, np.uint64)] * len(Shard._fields)
        return Shard(
            *(broadcasts[shard_id].arrays if shard_id in broadcasts else empty_arrays)
        )

    def score_batch(batch: pa.StringArray) -> Mapping[str, np.ndarray]:
        lookup = _NgramLookup(batch, summary)
        shard_ids, sizes = count_by_shard(assign_shards(lookup.keys, summary.n_shards))
        results = [
            get_shard(shard_id).answer(keys, summary.coding, summary.order)
            for shard_id, keys in zip(
                shard_ids.tolist(), np.split(lookup.keys, sizes.cumsum())
            )
        ]
        return lookup.scores(LookupResult(*map(np.concatenate, zip(*results))))

    return with_text_fields(
        texts, "text", _SCORE_SCHEMA, score_batch, _GROUP_BYTES
    ).drop("text")


def _score_by_shuffle(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts by shuffling each group's distinct keys to the shards and the results back."""
    summary = model.summary

    def build_requests(group: pa.Table) -> pa.Table:
        keys = _NgramLookup(group["text"].combine_chunks(), summary).keys
        shard_ids, sizes = count_by_shard(assign_shards(keys, summary.n_shards))
        is_word = ngram_lengths(keys) == 1
        upper_halves = (keys[is_word] >> 32).astype(np.uint32)
        return pa.table(
            {
                "group": pa.repeat(group["group"][0], len(shard_ids)),
                "shard": shard_ids,
                "lower_halves": to_blobs(keys.astype(np.uint32), sizes),
                "upper_halves": to_blobs(
                    upper_halves, run_sums(is_word, offsets(sizes))
                ),
            }
        )

    def look_up_counts(requests: pa.Table, shard_row: pa.Table) -> pa.Table:
        prepare_worker()
        keys = from_blobs(requests["lower_halves"], np.uint32).astype(np.uint64)
        is_word = ngram_lengths(keys) == 1
        is_context = ngram_lengths(keys) < summary.order
        keys[is_word] |= (
            from_blobs(requests["upper_halves"], np.uint32).astype(np.uint64) << 32
        )
        result = Shard.of(shard_row).answer(keys, summary.coding, summary.order)
        bounds = offsets(pc.binary_length(requests["lower_halves"]).to_numpy() // 4)
        sizes = np.diff(bounds), run_sums(is_context, bounds), run_sums(is_word, bounds)
        blobs = dict(zip(LookupResult._fields, map(to_blobs, result, sizes)))
        return pa.table(
            {"group": requests["group"], "shard": requests["shard"], **blobs}
        )

    def score_group(group: pa.Table, responses: pa.Table) -> pa.Table:
        blobs = responses.sort_by("shard").select(LookupResult._fields).columns
        dtypes = summary.coding.level_type, summary.coding.level_type, np.uint64
        result = LookupResult(*map(from_blobs, blobs, dtypes))
        scores = _NgramLookup(group["text"].combine_chunks(), summary).scores(result)
        return pa.table({"id": group["id"], **scores})

    n_groups = count_groups(texts, _GROUP_BYTES)
    grouped_texts = repartition_round_robin(
        assign_groups(texts, n_groups), "group", n_groups
    ).groupBy("group")
    requests_df = grouped_texts.applyInArrow(build_requests, _LOOKUP_REQUEST_SCHEMA)
    # When scoring far more text than the model was trained on, replicate each shard to spread the
    # lookups across tasks. The "desk" column is the salted shard key.
    n_salts = -(-n_groups // (_GROUPS_PER_PARTITION * summary.n_shards))
    n_salted_keys = n_salts * summary.n_shards
    requests_df = requests_df.withColumn(
        "desk", F.col("shard") * n_salts + F.col("group") % n_salts
    )
    salted_keys = F.expr(
        f"explode(sequence(shard * {n_salts}, (shard + 1) * {n_salts} - 1))"
    )
    replicated_shards = model.shards.withColumn("desk", salted_keys)
    responses_df = (
        repartition_round_robin(requests_df, "desk", n_salted_keys)
        .groupBy("desk")
        .cogroup(
            repartition_round_robin(replicated_shards, "desk", n_salted_keys).groupBy(
                "desk"
            )
        )
        .applyInArrow(look_up_counts, _LOOKUP_RESULT_SCHEMA)
    )
    schema = f"id {dict(texts.dtypes)['id']}, {_SCORE_SCHEMA}"
    grouped_responses = repartition_round_robin(
        responses_df, "group", n_groups
    ).groupBy("group")
    return grouped_texts.cogroup(grouped_responses).applyInArrow(score_group, schema)


class _NgramLookup:
    """The n-grams to look up for a batch of texts. ``keys`` is deduplicated and sorted."""

    def __init__(self, texts: pa.StringArray, summary: ModelSummary):
        tokens = Tokens.of(texts)
        self._summary = summary
        self._bounds = tokens.bounds
        higher_orders = [
            (keys, incomplete) for _, keys, incomplete in tokens.ngrams(summary.order)
        ]
        self._too_early = [incomplete for _, incomplete in higher_orders]
        all_keys = np.stack([tokens.keys, *(keys for keys, _ in higher_orders)])
        self.keys, self._places = np.unique(all_keys, return_inverse=True)

    def scores(self, result: LookupResult) -> dict[str, np.ndarray]:
        """Compute each text's token counts and scores from the lookup result for ``keys``."""
        coding = self._summary.coding
        lengths = ngram_lengths(self.keys)
        counts = coding.count_of(result.count_levels)
        successors, exact_counts = np.zeros((2, len(self.keys)))
        successors[lengths < self._summary.order] = coding.count_of(
            result.successor_levels
        )
        exact_counts[lengths == 1] = result.word_counts
        word_counts = exact_counts[self._places[0]]
        count = counts[self._places[0]]
        probability = self._summary.word_probability(count)
        for context_idx, idx, incomplete in zip(
            self._places, self._places[1:], self._too_early
        ):
            context_count = np.roll(count, 1)
            context_count[incomplete] = 0
            # Cap the count at those of its prefix and suffix, which removes most false positives.
            count = np.minimum(counts[idx], np.minimum(count, context_count))
            weight = np.maximum(
                np.minimum(np.roll(successors[context_idx], 1), context_count), 1
            )
            probability = (count + weight * probability) / (context_count + weight)
        base_probability = self._summary.word_probability(word_counts)
        return {
            "n_tokens": np.diff(self._bounds),
            "n_known": run_sums(word_counts > 0, self._bounds),
            "base_score": run_sums(
                np.log10(base_probability), self._bounds, np.float64
            ),
            "score": run_sums(np.log10(probability), self._bounds, np.float64),
        }
