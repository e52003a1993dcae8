"""Spelling variant detection: map words to a much more frequent form at edit distance one.

A single edit changes a word's letter count vector by a squared distance of at most two. A matrix product computes these
distances for a block of words of two adjacent lengths, and only the candidate pairs are compared letter by letter.

Blocking limits the comparisons without missing any pair. Each block covers edits in a range of positions, so its words
share the prefix before and the suffix after that range. Oversized blocks are split by bisecting the range. Each pair is
found only in the block covering its first differing position, and tasks emit per-word aggregates rather than pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    to_padded_matrix,
)
from panelspark.llm.frames import (
    hash_bucket,
    resolve_column,
    select_id_and_text,
    stage_and_clean_shuffle,
)
from panelspark.operators.joins import join_lookup, union_by_name
from panelspark.operators.skew import get_shuffle_partitions

# Regex character class for the English letters and the upper half of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

BLOCK_WORDS = 4096

# Approximate letters per batch of blocks sent to Python, and words per tile of the matrix product.
_LETTERS_PER_BATCH = 2_000_000
_TILE_WORDS = 128

# Maximum width of a letter count vector. Larger alphabets share counters, which preserves the distance bound.
_MAX_COUNTS = 128

# A block holds words of ``length`` and ``length + 1`` letters with the same ``frame`` (letters outside ``low:high``).
_BLOCK_KEYS = ["length", "low", "high", "frame"]
_NEIGHBOR_STATS_SCHEMA = "word string, n_near long, form string, form_n long"


def extract_words(
    docs: DataFrame,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and ``word`` of every maximal run of at least ``min_length`` ``LETTERS``, with A-Z lowercased.

    Texts are not truncated, and null or empty texts yield no words. Duplicate rows and rows with a null id are
    processed like any other. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    matches = F.explode(
        F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}+"), 0)
    )
    words = select_id_and_text(docs, id_column, text_column).select(
        "id", matches.alias("word")
    )
    return words.select(
        F.col("id").alias(id_column),
        F.translate("word", _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()).alias(
            "word"
        ),
    )


def _bisect_blocks(members: DataFrame) -> DataFrame:
    """Split each block's position range in half and emit every member into both resulting blocks."""
    midpoint = F.expr("CAST((low + high) div 2 AS int)")
    halves = F.array(
        F.struct("low", midpoint.alias("high")), F.struct(midpoint.alias("low"), "high")
    )
    frame = F.concat(
        F.left("word", "low"), F.right("word", F.col("length") - F.col("high"))
    )
    return members.select("word", "n", "length", F.inline(halves)).withColumn(
        "frame", frame
    )


def build_edit_distance_blocks(
    vocabulary: DataFrame, min_length: int, block_words: int
) -> DataFrame:
    """Return one ``word, n`` row for each block that a word belongs to.

    Only single-position blocks can exceed ``block_words``, and their size is bounded by the alphabet.
    """
    lengths = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("length")
    members = vocabulary.select("word", "n", lengths).where(
        F.col("length") >= min_length
    )
    members = members.withColumns({"low": F.lit(0), "high": F.col("length") + 1})
    final_blocks = []
    while True:
        members = _bisect_blocks(members)
        block_sizes = members.where("high - low > 1").groupBy(*_BLOCK_KEYS).count()
        oversized_blocks = stage_and_clean_shuffle(
            block_sizes.where(F.col("count") > block_words), "large-blocks"
        )
        if oversized_blocks.isEmpty():
            return union_by_name(*final_blocks, members)
        flagged_df = join_lookup(members, oversized_blocks, _BLOCK_KEYS, salt=True)
        final_blocks.append(flagged_df.where(F.isnull("count")).drop("count"))
        members = stage_and_clean_shuffle(
            flagged_df.where(F.isnotnull("count")).hint("rebalance"),
            "large-block-words",
        )


def _find_candidate_pairs(
    counts: np.ndarray, block_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tile, the row pairs in the same block whose letter counts are within a squared distance of two."""
    half_sq_norms = (counts * counts).sum(axis=1) / 2
    for start in range(0, len(counts), _TILE_WORDS):
        tile = slice(start, start + _TILE_WORDS)
        search_range = slice(start, block_ends[tile][-1])
        half_sq_distances = (
            half_sq_norms[tile, None]
            + half_sq_norms[search_range]
            - counts[tile] @ counts[search_range].T
        )
        left, right = np.divmod(
            np.flatnonzero(half_sq_distances <= 1), half_sq_distances.shape[1]
        )
        is_candidate = (left < right) & (right + start < block_ends[left + start])
        yield left[is_candidate] + start, right[is_candidate] + start


def _find_single_edit_pairs(
    members: pa.Table, block_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs that differ by one edit within their block's position range.

    All blocks must have the same ``length`` and be sorted with the shorter words first.
    """
    sizes, length, low, high = (
        members[name].to_numpy() for name in ("size", "length", "low", "high")
    )
    code_points = np.frombuffer(
        "".join(members["word"].to_pylist()).encode("utf-32-le"), "<u4"
    )
    encoded = pa.array(code_points).dictionary_encode()
    offsets = lengths_to_offsets(sizes)
    alphabet_size = len(encoded.dictionary)
    letter_ids = encoded.indices.to_numpy()
    width = min(alphabet_size, _MAX_COUNTS)
    counts = np.bincount(
        offsets_to_parent_indices(offsets) * width + letter_ids % width,
        minlength=len(sizes) * width,
    )
    # Single precision is exact as long as the sum of two squared lengths stays below 2**24.
    counts = counts.reshape(len(sizes), width).astype(
        np.float32 if sizes.max() < 2048 else np.float64
    )
    padded_words = to_padded_matrix(
        (letter_ids + 1).astype(np.min_scalar_type(alphabet_size)),
        offsets,
        sizes.max() + 1,
    )

    for left, right in _find_candidate_pairs(counts, block_ends):
        # Skip pairs of two longer words, which are compared in the blocks for their own length.
        has_short_word = sizes[left] == length[left]
        left = left[has_short_word]
        right = right[has_short_word]
        left_words = padded_words[left]
        right_words = padded_words[right]
        mismatches = left_words != right_words
        first_mismatch = mismatches.argmax(axis=1)
        suffix_mismatches = (left_words[:, :-1] != right_words[:, 1:]) & (
            np.arange(sizes.max()) >= first_mismatch[:, None]
        )
        is_single_edit = np.where(
            sizes[left] == sizes[right],
            mismatches.sum(axis=1) == 1,
            ~suffix_mismatches.any(axis=1),
        )
        is_match = (
            is_single_edit
            & (low[left] <= first_mismatch)
            & (first_mismatch < high[left])
        )
        yield left[is_match], right[is_match]


def _block_offsets(members: pa.Table) -> np.ndarray:
    key_changes = [
        pc.not_equal(members[name][1:], members[name][:-1]).to_numpy(
            zero_copy_only=False
        )
        for name in _BLOCK_KEYS
    ]
    return run_offsets(lengths_to_offsets(np.any(key_changes, axis=0)))


def _compute_neighbor_stats(bundle: pa.Table) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each block member that has neighbours.

    ``bundle`` must contain only complete blocks.
    """
    members = bundle.append_column("size", pc.utf8_length(bundle["word"]))
    members = members.combine_chunks().sort_by(
        [(name, "ascending") for name in (*_BLOCK_KEYS, "size")]
    )
    block_sizes = np.diff(_block_offsets(members))
    members = members.filter(np.repeat(block_sizes > 1, block_sizes))
    block_sizes = block_sizes[block_sizes > 1]
    block_ends = np.repeat(np.cumsum(block_sizes), block_sizes)

    frequency_order = pc.sort_indices(
        members, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    ranks = np.argsort(frequency_order)
    n_neighbors = np.zeros(len(members), np.int64)
    best_ranks = np.full(len(members), len(members))
    for start, stop in pairwise(run_offsets(members["length"].to_numpy())):
        for left, right in _find_single_edit_pairs(
            members[start:stop], block_ends[start:stop] - start
        ):
            word_indices = np.concatenate((left, right)) + start
            neighbor_indices = np.concatenate((right, left)) + start
            np.add.at(n_neighbors, word_indices, 1)
            np.minimum.at(best_ranks, word_indices, ranks[neighbor_indices])
    has_neighbors = n_neighbors > 0
    forms = members.take(frequency_order[best_ranks[has_neighbors]])
    return pa.table(
        dict(
            word=members["word"].filter(has_neighbors),
            n_near=n_neighbors[has_neighbors],
            form=forms["word"],
            form_n=forms["n"],
        )
    )


def _resolve_roots(edges: DataFrame, max_depth: int) -> DataFrame:
    """Resolve ``word, root`` edges to their final roots by pointer jumping, doubling the path length each pass."""
    for _ in range(max(max_depth - 1, 0).bit_length()):
        joined_df = join_lookup(edges, edges.toDF("root", "further"), "root", salt=True)
        edges = stage_and_clean_shuffle(
            joined_df.select("word", F.coalesce("further", "root").alias("root")),
            "roots",
        )
    return edges


def group_spellings(
    words: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    word_column: str = "word",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Aggregate word occurrences into one row per word and map spelling variants to their canonical form.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included. Two words are
    neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its most frequent
    neighbour, with ties broken by code-point order, provided that it is at least ``dominance`` times as frequent. Its
    ``root`` is the last word in the chain of forms. Returns ``word, form, root, n, n_near, form_n``.

    Null and empty words are dropped, and there is no maximum word length. ``n`` is the number of input rows per word.
    Other columns are ignored. Empty input returns an empty DataFrame. Results do not depend on ``block_words``.
    """
    if dominance < 2:
        raise ValueError(
            "A form must be at least twice as frequent, or following the forms might never end."
        )
    effective_min_length = max(min_length, 1)
    sanitized_words = words.select(
        F.make_valid_utf8(resolve_column(words, word_column).cast("string")).alias(
            "word"
        )
    )
    word_counts = sanitized_words.groupBy("word").agg(
        F.count_if(F.length("word") >= effective_min_length).alias("n")
    )
    vocabulary = stage_and_clean_shuffle(
        word_counts.where(F.col("n") >= max(min_count, 1)), "vocabulary"
    )
    n_letters, min_frequency, max_frequency = (
        vocabulary.agg(F.sum(F.length("word")), F.min("n"), F.max("n"))
        .fillna(1)
        .first()
    )

    # Each word belongs to four blocks, or a few more if blocks were split.
    n_bundles = max(
        ceil(4 * n_letters / _LETTERS_PER_BATCH), 4 * get_shuffle_partitions(words)
    )
    members = build_edit_distance_blocks(
        vocabulary, effective_min_length, block_words
    ).withColumn("bundle", hash_bucket(n_bundles, *_BLOCK_KEYS))
    bundles = members.repartition(ceil(n_bundles / 4), "bundle").groupBy("bundle")
    neighbor_stats = bundles.applyInArrow(
        _compute_neighbor_stats, _NEIGHBOR_STATS_SCHEMA
    )

    best_neighbor = F.min(
        F.when(F.isnotnull("form"), F.struct(-F.col("form_n"), "form", "form_n"))
    ).alias("best")
    by_word = union_by_name(vocabulary, neighbor_stats).groupBy("word")
    word_stats = by_word.agg(
        F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best_neighbor
    )
    form = F.when(F.col("best.form_n") >= dominance * F.col("n"), F.col("best"))
    forms_df = word_stats.select(
        "word",
        form["form"].alias("form"),
        "n",
        "n_near",
        form["form_n"].alias("form_n"),
    )
    forms_df = stage_and_clean_shuffle(forms_df.fillna({"n_near": 0}), "forms")

    max_depth = max(
        depth
        for depth in range(64)
        if min_frequency * dominance**depth <= max_frequency
    )
    roots = _resolve_roots(
        forms_df.where(F.isnotnull("form")).select("word", F.col("form").alias("root")),
        max_depth,
    )
    joined_df = forms_df.join(roots, "word", "left")
    return joined_df.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )
