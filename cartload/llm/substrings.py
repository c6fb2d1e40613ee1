"""Remove long duplicate passages using seed-and-extend matching.

A *window* is a run of ``min_words`` words. A word is removed if a window that covers it occurs
anywhere else in the corpus.

1. **Seed.** Each window's *anchor* is the minimum hash of the short word n-grams in it
   (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Equal windows have equal anchors, and
   adjacent windows usually share one, so only about one row is emitted per twelve words. Documents
   are joined on these anchors.
2. **Extend.** A seed is extended in both directions over all windows that selected it (its
   ``reach``). If all occurrences of an anchor span the same words, the match is complete.
   Otherwise, every extension to a full window, from leftmost to rightmost, is matched.
3. **Keep maximal repeats.** Overlapping or adjacent matches are merged into spans.

Extensions are matched by grouping on their fingerprints rather than pairwise, so the cost is linear
in the number of occurrences, even for a passage shared by a third of the corpus. A false positive
requires a collision of both the 64-bit anchor and the 64-bit fingerprint.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, count, size, struct

from cartload.llm.batches import (
    Chunks,
    Columns,
    TokenizedTexts,
    to_list_array,
    map_chunks,
    counts_to_offsets,
    group_indices,
    concat_ranges,
    make_span_hasher,
    split_words,
)
from cartload.llm.text import DOCUMENT_KEY, document_key, document_text
from cartload.operators.skew import skew_join
from cartload.storage.scratch import materialize, working_tables


def remove_duplicate_passages(
    docs: DataFrame, *, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove every occurrence of each repeated passage of at least ``min_words`` words.

    Repeats within a single text count, as do fully duplicated rows. Duplicates are detected in the
    original input; the remaining text is not checked again.

    Args:
        anchor_words: the seed length, a third of ``min_words`` by default. Shorter seeds produce
            fewer rows but more spurious matches to extend; the result is the same.

    Returns:
        One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the ``start`` and
        exclusive ``end`` of each maximal repeat, in words) and ``kept_text`` (the remaining words,
        joined by single spaces; empty for a null text).
    """
    anchor_words = anchor_words or max(1, min_words // 3)
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    texts = docs.select("doc_id", *document_key(), document_text().alias("text"))

    with working_tables(docs.sparkSession) as save:
        anchors = save(_extract_anchors(texts, min_words, anchor_words))
        seeds = save(_collect_seeds(anchors, save(_find_shared_anchors(anchors))))
        unmatched_windows = _find_unmatched_windows(texts, seeds, min_words)
        matches = materialize(seeds.join(unmatched_windows, DOCUMENT_KEY, "left"))

    return map_chunks(
        texts.join(matches, DOCUMENT_KEY, "left"),
        functools.partial(_remove_duplicate_spans, min_words=min_words),
        carried=["doc_id"],
        added="n_words long, n_removed long, spans array<struct<start: long, end: long>>,"
        " kept_text string",
    )


def _extract_anchors(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return one row per run of ``n_windows`` windows sharing an anchor, from word ``first``."""
    return map_chunks(
        texts.drop("doc_id"),
        functools.partial(_winnow, min_words=min_words, anchor_words=anchor_words),
        carried=DOCUMENT_KEY,
        added="anchor long, reach long, first int, n_windows int",
    )


def _find_shared_anchors(anchors: DataFrame) -> DataFrame:
    """Return repeated anchors, flagged ``complete`` if all occurrences span the same words."""
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("occurrences"),
        (F.min("reach") == F.max("reach")).alias("complete"),
    )
    return anchor_counts.where("occurrences > 1").drop("occurrences")


def _collect_seeds(anchors: DataFrame, shared_anchors: DataFrame) -> DataFrame:
    """Collect the shared anchors of each document, omitting documents that have none."""
    matched = skew_join(
        anchors, shared_anchors, "anchor", spread_by=[*DOCUMENT_KEY, "first"]
    )
    seed = struct("anchor", "first", "n_windows", "complete")
    return matched.groupBy(*DOCUMENT_KEY).agg(collect_set(seed).alias("seeds"))


def _find_unmatched_windows(
    texts: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Return, per document, the start offsets of windows that contain a seed but occur only once.

    A unique window keeps its location through the aggregation, which avoids a second join.
    """
    incomplete_seeds = seeds.withColumn(
        "seeds", F.filter("seeds", lambda seed: ~seed["complete"])
    )
    extensions = map_chunks(
        texts.drop("doc_id").join(
            incomplete_seeds.where(size("seeds") > 0), DOCUMENT_KEY
        ),
        functools.partial(_extend_seeds, min_words=min_words),
        carried=DOCUMENT_KEY,
        added="anchor long, fingerprint long, start int",
    )
    location_columns = [F.first(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    window_counts = extensions.groupBy("anchor", "fingerprint").agg(
        count("*").alias("n"), *location_columns
    )
    unique_windows = window_counts.where("n = 1")
    return unique_windows.groupBy(*DOCUMENT_KEY).agg(
        collect_list("start").alias("unmatched")
    )


def _winnow(chunks: Chunks, min_words: int, anchor_words: int) -> Columns:
    for chunk in chunks:
        words = split_words(chunk["text"])
        n_windows = np.maximum(np.diff(words.offsets) - min_words + 1, 0)
        if not n_windows.any():
            continue
        hash_spans = make_span_hasher(words)
        starts, row = concat_ranges(words.offsets[:-1], n_windows), group_indices(
            n_windows
        )
        ngram_starts = np.arange(len(words.codes) - anchor_words + 1)
        ngram_hashes = hash_spans(ngram_starts, ngram_starts + anchor_words)
        anchor = _sliding_minimum(ngram_hashes, min_words - anchor_words + 1)[starts]

        is_boundary = np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]
        # In repetitive text, an anchor can recur before its previous occurrence leaves the window.
        is_new_occurrence = ngram_hashes[starts + min_words - anchor_words] == anchor
        run_starts = np.flatnonzero(is_boundary | is_new_occurrence)
        yield (
            *(chunk[name].take(row[run_starts]) for name in DOCUMENT_KEY),
            anchor[run_starts],
            np.add.reduceat(hash_spans(starts, starts + min_words), run_starts),
            starts[run_starts] - words.offsets[row[run_starts]],
            np.diff(run_starts, append=len(starts)),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _expand_seed_windows(
    seeds: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, anchor and start offset of every window covered by a seed."""
    flat = seeds.flatten()
    anchor, first, counts = (
        flat.field(f).to_numpy() for f in ("anchor", "first", "n_windows")
    )
    return (
        np.repeat(_parent_row_indices(seeds), counts),
        np.repeat(anchor, counts),
        concat_ranges(first, counts),
    )


def _parent_row_indices(lists: pa.ListArray) -> np.ndarray:
    return group_indices(lists.value_lengths().fill_null(0).to_numpy())


def _extend_seeds(chunks: Chunks, min_words: int) -> Columns:
    for chunk in chunks:
        words = split_words(chunk["text"])
        row, anchor, start = _expand_seed_windows(chunk["seeds"])
        start_in_chunk = words.offsets[row] + start
        fingerprint = make_span_hasher(words)(
            start_in_chunk, start_in_chunk + min_words
        )
        yield *(
            chunk[name].take(row) for name in DOCUMENT_KEY
        ), anchor, fingerprint, start


def _remove_duplicate_spans(chunks: Chunks, min_words: int) -> Columns:
    for chunk in chunks:
        words = split_words(chunk["text"])
        row, _, start = _expand_seed_windows(chunk["seeds"])
        unmatched = chunk["unmatched"]
        is_duplicate_start = np.zeros(len(words.codes), bool)
        is_duplicate_start[words.offsets[row] + start] = True
        is_duplicate_start[
            words.offsets[_parent_row_indices(unmatched)]
            + unmatched.flatten().to_numpy()
        ] = False

        cumulative_starts = np.r_[
            np.zeros(min_words, np.int64), is_duplicate_start.cumsum()
        ]
        is_removed = cumulative_starts[min_words:] > cumulative_starts[:-min_words]
        kept_offsets = counts_to_offsets(~is_removed)[words.offsets]
        kept_words = to_list_array(
            words.vocabulary.take(words.codes[~is_removed]), kept_offsets
        )
        n_words = np.diff(words.offsets)
        yield (
            chunk["doc_id"],
            n_words,
            n_words - np.diff(kept_offsets),
            _maximal_spans(words, is_removed),
            pc.binary_join(kept_words, pa.scalar(" ", words.vocabulary.type)),
        )


def _maximal_spans(words: TokenizedTexts, is_removed: np.ndarray) -> pa.ListArray:
    prev_removed = np.r_[False, is_removed]
    next_removed = np.r_[is_removed, False]
    inside_span = prev_removed & next_removed
    inside_span[words.offsets] = False
    starts = np.flatnonzero(next_removed & ~inside_span)
    ends = np.flatnonzero(prev_removed & ~inside_span)
    offsets = np.searchsorted(starts, words.offsets)
    text_starts = np.repeat(words.offsets[:-1], np.diff(offsets))
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return to_list_array(spans, offsets)
