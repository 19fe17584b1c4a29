"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled documents. The models store the most frequent n-grams in sorted,
size-bounded hash arrays that are broadcast to the executors. A text is assigned the language with the lowest
cross-entropy (bits per character), and is rejected if that exceeds the language's calibrated threshold.

Text is normalised by lowercasing letters and collapsing each run of non-letters into a single space.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rooftree.llm.documents import sanitise_text
from rooftree.llm.ragged import RaggedArray, lengths_to_offsets
from rooftree.llm.tasks import (
    Columns,
    iter_chunks,
    map_batches,
    with_computed_columns,
    written_steps,
)
from rooftree.llm.words import GOLDEN_GAMMA, hash_windows, mix64
from rooftree.operators.joins import join_lookup
from rooftree.runtime import collect_bounded, written

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAMS = 1_000_000
DISCOUNT = 0.75
# Every model backs off to the same uniform distribution over this many characters.
ALPHABET_SIZE = 1 << 16
CALIBRATION_FOLDS = 10
# Lower bounds for each threshold: the recall on a language's held-out texts, and the margin in bits above their median.
TARGET_RECALL = 0.99
MIN_MARGIN = 1.0

_SPACE = ord(" ")
_GRAMS_AT_ONCE = 1 << 21
_STEPS_PER_BIT = 20
_HASH_BUCKETS = 64


class _SortedTable(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, query_keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(query_keys), default)
        indices = np.minimum(self.keys.searchsorted(query_keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == query_keys, self.values[indices], default)


class _NgramLevel(NamedTuple):
    """One order of a model: the discounted probability of each n-gram and the backoff weight of each context."""

    grams: _SortedTable
    contexts: _SortedTable

    @classmethod
    def estimate(
        cls, ngrams: np.ndarray, counts: np.ndarray, context_totals: np.ndarray
    ) -> _NgramLevel:
        """Estimate a level from counts. `context_totals` are pre-pruning, so pruned mass goes to the backoff weight."""
        contexts, context_indices = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        probabilities = (counts - DISCOUNT) / context_totals
        keys = _hash_rows(ngrams)
        sort_order = keys.argsort()
        return cls(
            _SortedTable(keys[sort_order], probabilities[sort_order]),
            _SortedTable(contexts, 1 - np.bincount(context_indices, probabilities)),
        )


@dataclass(frozen=True)
class CharacterModels:
    """Per-language character n-gram models, each with one level per order from 1 to `order`."""

    order: int
    levels: dict[str, list[_NgramLevel]]

    def bits(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """For each language, yield the surprisal in bits of each n-gram's last code point given its context."""
        keys = [
            (_hash_rows(ngrams[:, -n:]), _hash_rows(ngrams[:, -n:-1]))
            for n in range(1, self.order + 1)
        ]
        unique_keys = [
            [np.unique(hashes, return_inverse=True) for hashes in pair] for pair in keys
        ]
        for levels in self.levels.values():
            probability = np.full(len(ngrams), 1 / ALPHABET_SIZE)
            for level, ((suffixes, suffix_indices), (contexts, context_indices)) in zip(
                levels, unique_keys
            ):
                probability *= level.contexts.get(contexts, 1.0)[context_indices]
                probability += level.grams.get(suffixes, 0.0)[suffix_indices]
            yield -np.log2(probability)

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's bits per character for each language, and its normalised length (0 if it has no letters)."""
        total_bits = np.zeros((len(texts), len(self.levels)))
        lengths = np.zeros(len(texts), np.int64)
        for ngrams, occurrences in _iter_distinct_ngrams(texts, self.order):
            lengths += occurrences.lengths
            for lang_index, bits in enumerate(self.bits(ngrams)):
                total_bits[:, lang_index] += RaggedArray(
                    bits.take(occurrences.values), occurrences.offsets
                ).sums()
        return total_bits / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier made up of character models and a maximum accepted cross-entropy for each."""

    models: CharacterModels
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        max_grams: int = MAX_NGRAMS,
        text: str = "text",
        lang: str = "lang",
    ) -> LanguageIdentifier:
        """Train on the full text of every labelled row that contains a letter. Duplicate rows are counted each time.

        `max_grams` caps the total model size: each language and order keeps its most frequent n-grams up to an equal
        quota, and unused quota is redistributed. Thresholds are calibrated on a 10% holdout, using models trained
        without it. A language with no held-out texts has no rejection threshold.
        """
        labelled_docs = docs.select(
            sanitise_text(text).alias("text"), F.col(lang).cast("string").alias("lang")
        )
        is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        labelled_docs = labelled_docs.where("lang is not null").withColumn(
            "spared", is_holdout
        )
        with written_steps(docs.sparkSession):
            counts = _select_top_ngrams(
                written(_count_ngrams(labelled_docs, order)), order, max_grams
            )
        models = _fit_models(counts, "count", order)
        return cls(
            models,
            _calibrate_thresholds(
                labelled_docs.where("spared"),
                _fit_models(counts, "unspared_count", order),
            ),
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `lang_pred`, its `cross_entropy`, a confidence `score` from 0 to 1, and a `rejected` flag.

        Only the text column is read, and it is never truncated. The score weighs the best language against the others
        and an "unknown" class; ties go to the language that sorts first. A text that is null or has no letters is
        labelled `und`, scores 0 and is rejected. If no languages were trained, all other texts are also `und` but are
        not rejected. Duplicate rows get the same prediction, existing columns with the output names are overwritten,
        and empty input produces empty output.
        """
        broadcast_identifier = docs.sparkSession.sparkContext.broadcast(self)
        schema = (
            "lang_pred string, score double, cross_entropy double, rejected boolean"
        )
        return with_computed_columns(
            docs,
            [sanitise_text(text)],
            lambda texts: broadcast_identifier.value.classify(texts),
            schema,
        )

    def classify(self, texts: pa.Array) -> Columns:
        """Compute the output columns of `identify` for a chunk of texts."""
        entropies, lengths = self.models.cross_entropies(texts)
        labels = np.array([*self.models.levels, UNDETERMINED], object)
        is_classifiable = (lengths > 0) & bool(self.models.levels)
        entropies = np.column_stack([entropies, np.where(is_classifiable, np.inf, -1)])
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        entropies[:, -1] = thresholds = np.append(self.thresholds, 0)[best_indices]
        # Characters are far from independent, so scale the log-odds by the square root of the length.
        odds = np.exp2(
            np.minimum(
                (min_entropies[:, None] - entropies) * np.sqrt(lengths)[:, None], 1000
            )
        )
        return {
            "lang_pred": labels[best_indices],
            "score": is_classifiable / odds.sum(axis=1),
            "cross_entropy": pa.array(min_entropies, mask=~is_classifiable),
            "rejected": (lengths == 0) | (min_entropies > thresholds),
        }


@cache
def _build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class: 2 for letters, 1 for combining marks, 0 otherwise."""
    char_classes = np.zeros(sys.maxunicode + 1, np.uint8)
    characters = (
        np.arange(len(char_classes), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"(\p{M}+)|(\p{L}+)", characters):
        char_classes[match.start() : match.end()] = match.lastindex
    return char_classes


def _to_code_points(strings: pa.Array) -> RaggedArray:
    utf32_bytes = (
        RaggedArray.from_binary(strings).values.tobytes().decode().encode("utf-32-le")
    )
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(strings).to_numpy()),
    )


def _iter_distinct_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, RaggedArray]]:
    """For each chunk of characters, yield its distinct n-grams as rows and each text's occurrences as row indices."""
    texts = _to_code_points(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    char_classes = _build_char_class_table().take(texts.values)
    has_letter = np.maximum.reduceat(char_classes, texts.offsets[:-1]) == 2
    in_word = (char_classes > 0) & np.repeat(has_letter, texts.lengths)
    symbols = RaggedArray(np.where(in_word, texts.values, _SPACE), texts.offsets).where(
        in_word | np.roll(in_word, 1)
    )

    pad_positions = np.repeat(symbols.offsets[:-1], order - 1)
    padded = np.insert(symbols.values, pad_positions, _SPACE)
    is_ngram_start = np.insert(
        np.ones(len(symbols.values), bool), pad_positions, False
    )[order - 1 :]
    n_processed = 0
    for chunk_start in range(0, len(is_ngram_start), _GRAMS_AT_ONCE):
        chunk = padded[chunk_start : chunk_start + _GRAMS_AT_ONCE + order - 1]
        starts = np.flatnonzero(
            is_ngram_start[chunk_start : chunk_start + _GRAMS_AT_ONCE]
        )
        encoded = pc.dictionary_encode(hash_windows(chunk, order)[starts])
        ngram_ids = encoded.indices.to_numpy().astype(np.intp)
        distinct_starts = np.empty(len(encoded.dictionary), np.intp)
        distinct_starts[ngram_ids] = starts
        occurrences = RaggedArray(
            ngram_ids, np.clip(symbols.offsets - n_processed, 0, len(starts))
        )
        yield chunk[distinct_starts[:, None] + np.arange(order)], occurrences
        n_processed += len(starts)


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = mix64(hashes + column + GOLDEN_GAMMA)
    return hashes


def _count_ngrams_in_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        group_keys = pa.table(
            {
                "lang": batch["lang"],
                "spared": batch["spared"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            group_keys.group_by(["lang", "spared"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            for chunk in iter_chunks([batch.take(group["row_list"])]):
                for ngrams, occurrences in _iter_distinct_ngrams(chunk["text"], order):
                    counts = np.bincount(occurrences.values)
                    yield {
                        "lang": pa.repeat(group["lang"], len(ngrams)),
                        "gram": ngrams.view(f"<U{order}").ravel(),
                        "count": counts,
                        "unspared_count": counts * (not group["spared"]),
                    }


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    """Compute raw counts for the highest order and continuation counts (distinct preceding characters) for the rest.

    Each count is returned with its total over all n-grams that share the same context.
    """
    schema = "lang string, gram string, count long, unspared_count long"
    sum_exprs = [F.sum(name).alias(name) for name in ("count", "unspared_count")]
    counts = (
        map_batches(labelled_docs, partial(_count_ngrams_in_batches, order), schema)
        .groupBy("lang", "gram")
        .agg(*sum_exprs)
    )
    counts = level_counts = written(counts)
    for _ in range(order - 1):
        level_counts = level_counts.groupBy(
            "lang", F.substring("gram", 2, order).alias("gram")
        ).agg(
            F.count("*").alias("count"),
            F.count_if(F.col("unspared_count") > 0).alias("unspared_count"),
        )
        counts = counts.union(level_counts)
    context_window = Window.partitionBy("lang", F.left("gram", F.col("n") - 1))
    context_totals = {
        f"context_{name}": F.sum(name).over(context_window)
        for name in ("count", "unspared_count")
    }
    return counts.withColumn("n", F.length("gram")).withColumns(context_totals)


def _max_min_fair_quota(sizes: list[int], capacity: int) -> int:
    """Return the per-table size limit, redistributing the capacity that smaller tables leave unused."""
    for n_allocated, size in enumerate(sorted(sizes)):
        if size > (quota := capacity // (len(sizes) - n_allocated)):
            return quota
        capacity -= size
    return max(sizes, default=0)


def _select_top_ngrams(counts: DataFrame, order: int, max_grams: int) -> pa.Table:
    """Collect at most `max_grams` of the most frequent n-grams. Near ties are kept or dropped in whole hash buckets."""
    level_sizes = (
        counts.groupBy("lang", "n")
        .count()
        .groupBy("lang")
        .agg(F.collect_list("count").alias("sizes"))
    )
    languages = collect_bounded(level_sizes, MAX_LANGUAGES, "languages")
    quota = _max_min_fair_quota(
        [size for row in languages for size in row.sizes], max_grams
    )
    counts = counts.withColumn(
        "lot",
        F.floor(4 * F.log2("count")) * _HASH_BUCKETS
        + F.pmod(F.xxhash64("gram"), F.lit(_HASH_BUCKETS)),
    )
    running_total = F.sum("grams").over(
        Window.partitionBy("lang", "n").orderBy(F.desc("lot"))
    )
    cutoffs = (
        counts.groupBy("lang", "n", "lot")
        .agg(F.count("*").alias("grams"))
        .withColumn("so_far", running_total)
        .where(F.col("so_far") <= quota)
        .groupBy("lang", "n")
        .agg(F.min("lot").alias("cut"))
    )
    return (
        join_lookup(counts, cutoffs, ["lang", "n"], "inner")
        .where("lot >= cut")
        .drop("lot", "cut")
        .toArrow()
    )


def _fit_models(counts: pa.Table, count_col: str, order: int) -> CharacterModels:
    def estimate_levels(lang_counts: pa.Table) -> Iterator[_NgramLevel]:
        for n in range(1, order + 1):
            rows = lang_counts.filter((pc.field("n") == n) & (pc.field(count_col) > 0))
            ngrams = _to_code_points(rows["gram"].combine_chunks()).values.reshape(
                -1, n
            )
            yield _NgramLevel.estimate(
                ngrams,
                rows[count_col].to_numpy(),
                rows[f"context_{count_col}"].to_numpy(),
            )

    languages = sorted(counts["lang"].unique().to_pylist())
    return CharacterModels(
        order,
        {
            lang: list(estimate_levels(counts.filter(pc.field("lang") == lang)))
            for lang in languages
        },
    )


def _calibrate_thresholds(
    holdout_docs: DataFrame, models: CharacterModels
) -> np.ndarray:
    """Set each threshold midway between the median cross-entropies of in-language and out-of-language texts.

    A threshold is raised where needed to satisfy `MIN_MARGIN` and `TARGET_RECALL`.
    """
    languages = list(models.levels)
    broadcast_models = holdout_docs.sparkSession.sparkContext.broadcast(models)

    def bin_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches):
            entropies, lengths = broadcast_models.value.cross_entropies(chunk["text"])
            labels = (
                pc.index_in(chunk["lang"], pa.array(languages, pa.string()))
                .fill_null(-1)
                .to_numpy()
            )
            rows, model_indices = np.nonzero(
                np.broadcast_to(lengths[:, None] > 0, entropies.shape)
            )
            bins = np.ceil(entropies[rows, model_indices] * _STEPS_PER_BIT).astype(
                np.int32
            )
            yield {
                "model": model_indices,
                "own": labels[rows] == model_indices,
                "step": bins,
            }

    # The histograms have only a few hundred bins per language, so they are safe to collect.
    binned_entropies = map_batches(
        holdout_docs, bin_entropies, "model int, own boolean, step int"
    )
    histograms = (
        binned_entropies.groupBy("model", "own", "step")
        .count()
        .toArrow()
        .sort_by("step")
    )

    def get_quantile(
        model_index: int, in_language: bool, q: float, default: float
    ) -> float:
        rows = histograms.filter(
            (pc.field("model") == model_index) & (pc.field("own") == in_language)
        )
        if not len(rows):
            return default
        cumulative_counts = np.cumsum(rows["count"].to_numpy())
        return (
            rows["step"].to_numpy()[
                cumulative_counts.searchsorted(q * cumulative_counts[-1])
            ]
            / _STEPS_PER_BIT
        )

    def compute_threshold(model_index: int) -> float:
        in_median = get_quantile(model_index, True, 0.5, math.inf)
        out_median = get_quantile(model_index, False, 0.5, math.log2(ALPHABET_SIZE))
        return max(
            (in_median + out_median) / 2,
            in_median + MIN_MARGIN,
            get_quantile(model_index, True, TARGET_RECALL, math.inf),
        )

    return np.array(
        [compute_threshold(model_index) for model_index in range(len(languages))]
    )
