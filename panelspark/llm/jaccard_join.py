"""An exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

If two sets with the same token order overlap by ``a``, their first ``size - a + l`` tokens share at least ``l`` (Wang,
Li and Feng, "Can we beat the prefix filtering?", 2012). A longer prefix reads more posting list entries but leaves
fewer candidates, so each document uses the length that minimizes the estimated total cost.

Prefixes are matched before the full sets are shuffled for comparison. Near duplicates share a cluster key (``home``)
and each cluster's prefixes are merged, so a group of duplicates enters the token join once and candidate document
pairs are never materialized as rows. Two clusters are a candidate pair only if they reach the required number of
matches and pass the size filter. Their sets are packed into blocks of bounded size, and each task independently counts
per-document matches, verifies candidates and aggregates links. A group of ``g`` distinct near duplicates still needs
``g * g / 2`` comparisons, because its links are counted, but the work is spread evenly across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.arrays import (
    slice_by_weight,
    from_list_array,
    finalize_group_result,
    wrap_arrow_task,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
)
from panelspark.llm.frames import (
    hash_bucket,
    resolve_column,
    select_id_and_text,
    unique_column_name,
    stage_and_clean_shuffle,
)
from panelspark.llm.links import LINK_STATS_SCHEMA, LinkAccumulator
from panelspark.llm.shingles import (
    decode_frequencies,
    build_ordered_sets,
    token_frequency,
)
from panelspark.operators.joins import join_lookup
from panelspark.operators.skew import get_shuffle_partitions
from panelspark.sources.tables import counts_schema

# Approximate cost of shuffling and verifying one candidate token, relative to reading one posting list entry.
VERIFY_COST = 0.25

# Number of MinHashes in a cluster key. More would split a group of near duplicates across many clusters.
CLUSTER_MINHASHES = 2

# In the token join, a frequent token gets one salt bucket per this many documents.
DOCUMENTS_PER_SALT = 4096

# Even for short documents, a block holds at most the average number of documents per task, clamped to this range.
MIN_BLOCK_DOCUMENTS = 64
MAX_BLOCK_DOCUMENTS = 1024

# Number of posting list entries or bitset words that a task materializes at a time.
_STEP_SIZE = 1 << 20


def adaptive_prefix(frequencies: np.ndarray, min_overlap: int) -> int:
    """Return the lowest-cost prefix length, given the document frequencies of a set's shared tokens, rarest first.

    Each token added to the shortest safe prefix requires one more match. A prefix that reads ``e`` posting list entries
    and requires ``l`` matches leaves at most ``e / l`` candidates to verify.
    """
    min_length = len(frequencies) - min_overlap + 1
    n_postings = np.cumsum(frequencies - 1)[min_length - 1 :]
    n_candidates = n_postings / np.arange(1, min_overlap + 1)
    return min_length + int(
        np.argmin(n_postings + n_candidates * len(frequencies) * VERIFY_COST)
    )


def _ceil_multiply(sizes: int | np.ndarray, ratio: Fraction) -> int | np.ndarray:
    return -(-sizes * ratio.numerator // ratio.denominator)


def _min_hashes(
    tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a combined MinHash key for each token range. Similar ranges are likely to get the same key."""
    hashes = tokens[ranges(starts, lengths)]
    key = np.uint64(0)
    for _ in range(CLUSTER_MINHASHES):
        hashes = pd.util.hash_array(hashes)
        key = pd.util.hash_array(
            key + np.minimum.reduceat(hashes, lengths_to_offsets(lengths)[:-1])
        )
    return key.view(np.int64)


def _add_prefix_lengths(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Add each set's required ``n_matches``, prefix lengths ``as_larger`` and ``as_smaller``, and cluster key ``home``.

    At threshold t, the overlap of a linked pair is at least t of the larger set and 2t / (1 + t) of the smaller one.
    Near duplicates tend to share a cluster key because it is built from MinHashes of the middle third of the tokens,
    which excludes both edits (rare tokens) and boilerplate (frequent tokens).
    """

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sizes, (tokens, offsets) = batch["size"].to_numpy(), from_list_array(
                batch["tokens"]
            )
            lengths = np.diff(offsets)
            overlap_as_larger = _ceil_multiply(sizes, threshold)
            overlap_as_smaller = _ceil_multiply(sizes, 2 * threshold / (1 + threshold))

            # A set with too few shared tokens to be the smaller side is not indexed and needs no adaptive prefix.
            as_smaller = np.zeros(len(sizes), np.int64)
            n_matches = overlap_as_smaller - overlap_as_larger + 1
            for row in np.flatnonzero(lengths >= overlap_as_smaller):
                as_smaller[row] = adaptive_prefix(
                    decode_frequencies(tokens[offsets[row] : offsets[row + 1]]),
                    overlap_as_smaller[row],
                )
                n_matches[row] = (
                    as_smaller[row] - lengths[row] + overlap_as_smaller[row]
                )
            n_matches = np.minimum(n_matches, overlap_as_larger)
            as_larger = lengths - overlap_as_larger + n_matches
            cluster_key = _min_hashes(
                tokens, offsets[:-1] + lengths // 3, lengths - 2 * (lengths // 3)
            )
            new_columns = [
                n_matches,
                as_larger,
                as_smaller,
                cluster_key,
                _min_hashes(tokens, offsets[:-1], as_larger),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns], names=[*batch.schema.names, *names]
            )

    names = ["n_matches", "as_larger", "as_smaller", "home", "prefix_hash"]
    return sets.mapInArrow(
        wrap_arrow_task(compute_prefixes),
        f"{sets.schema.toDDL()}, {counts_schema(*names)}",
    )


def _split_loose_clusters(sets: DataFrame) -> DataFrame:
    """Split clusters whose sets mostly have different prefixes. Such sets share a passage but are not duplicates."""
    clusters = sets.groupBy("home").agg(
        (F.count("*") >= 2 * F.count_distinct("prefix_hash")).alias("is_tight")
    )
    flagged = join_lookup(
        sets,
        stage_and_clean_shuffle(clusters.where("is_tight"), "tight-homes"),
        "home",
        salt=True,
    )
    cluster_key = F.when(F.col("is_tight"), F.col("home")).otherwise(
        F.xxhash64("home", "prefix_hash")
    )
    return stage_and_clean_shuffle(
        flagged.withColumn("home", cluster_key).drop("is_tight", "prefix_hash"),
        "shingle-sets",
    )


def _find_candidate_cluster_pairs(
    sets: DataFrame, clusters: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the cluster pairs ``one, other`` that have enough prefix matches and pass the size filter."""

    def explode_prefix_tokens(side: str, length_column: str) -> DataFrame:
        tokens = F.explode(F.slice("tokens", 1, F.col(length_column).cast("int")))
        return sets.select(F.col("home").alias(side), tokens.alias("token")).distinct()

    n_salts = F.least(
        F.ceil(token_frequency("token") / DOCUMENTS_PER_SALT),
        F.lit(get_shuffle_partitions(sets)),
    )
    larger = explode_prefix_tokens("one", "as_larger").withColumn(
        "salt", hash_bucket(n_salts, "one")
    )
    smaller = explode_prefix_tokens("other", "as_smaller").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    pairs = (
        larger.join(smaller, ["token", "salt"])
        .where("one != other")
        .groupBy("one", "other")
        .count()
    )

    # Each prefix contains the prefix for any lower match count, so a pair must reach the lower of its two n_matches.
    limits = clusters.select("home", F.struct("n_matches", "smallest", "largest"))
    pairs = join_lookup(
        join_lookup(pairs, limits.toDF("one", "a"), "one"),
        limits.toDF("other", "b"),
        "other",
    )
    size_filter = f"a.largest >= b.smallest AND b.largest * {threshold.denominator} >= a.smallest * {threshold.numerator}"
    return pairs.where(
        f"count >= least(a.n_matches, b.n_matches) AND {size_filter}"
    ).select("one", "other")


def _assign_clusters_to_blocks(
    clusters: DataFrame, cluster_pairs: DataFrame, block_tokens: int
) -> DataFrame:
    """Return ``home, hub, n_blocks`` for clusters that may have a link. The hub is the heaviest of it and its neighbours.

    Outliers of a large group therefore share its blocks, instead of needing a separate comparison for each pair.
    """
    hub_candidates = clusters.select(
        F.col("home").alias("other"), F.struct("weight", "home").alias("hub")
    )
    self_pairs = clusters.where("n_sets > 1").selectExpr("home AS one", "home AS other")
    endpoints = F.explode(F.array("one", "other"))
    symmetric_pairs = (
        cluster_pairs.union(self_pairs)
        .select("*", endpoints.alias("home"))
        .select("home", endpoints.alias("other"))
    )
    hubs = (
        join_lookup(symmetric_pairs, hub_candidates, "other")
        .groupBy("home")
        .agg(F.max("hub")["home"].alias("hub"))
    )
    hubs = stage_and_clean_shuffle(
        hubs.join(clusters.select("home", "weight"), "home"), "hubs"
    )
    block_counts = hubs.groupBy("hub").agg(
        F.ceil(F.sum("weight") / block_tokens).alias("n_blocks")
    )
    return stage_and_clean_shuffle(
        join_lookup(hubs.drop("weight"), block_counts, "hub"), "hub-blocks"
    )


def _plan_block_comparisons(
    sets: DataFrame, assignments: DataFrame, cluster_pairs: DataFrame, block_tokens: int
) -> DataFrame:
    """Return ``block, host, party``: the comparison groups that each block must be in to cover every possible link.

    A block is compared with itself in ``party`` -1. For two blocks of the same or neighbouring hubs, the heavier is the
    host (build side) and the lighter is the guest (probe side). Each host's guests are split into batches of about one
    block's weight, numbered by ``party``.
    """
    blocks = sets.groupBy("hub", "block").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_sets")
    )
    blocks = stage_and_clean_shuffle(blocks, "blocks")
    hub_lookup = assignments.select("home", "hub")
    hub_pairs = join_lookup(
        join_lookup(cluster_pairs, hub_lookup.toDF("one", "a"), "one"),
        hub_lookup.toDF("other", "b"),
        "other",
    )
    hub_pairs = (
        hub_pairs.select(F.least("a", "b"), F.greatest("a", "b"))
        .union(assignments.select("hub", "hub"))
        .toDF("one", "other")
    )

    block_weights = blocks.select("hub", F.struct("weight", "block"))
    pairs = (
        hub_pairs.distinct()
        .join(block_weights.toDF("one", "a"), "one")
        .join(block_weights.toDF("other", "b"), "other")
    )
    pairs = pairs.where("one != other OR a < b")
    comparisons = pairs.select(
        F.greatest("a", "b")["block"].alias("host"), F.least("a", "b").alias("guest")
    )
    preceding_weight = F.sum("guest.weight").over(
        Window.partitionBy("host").orderBy("guest")
    ) - F.col("guest.weight")
    comparisons = comparisons.select(
        "host", "guest.block", F.floor(preceding_weight / block_tokens).alias("party")
    )

    cross_block = comparisons.select(
        F.explode(F.array("block", "host")).alias("block"), "host", "party"
    ).distinct()
    within_block = blocks.where("n_sets > 1").select(
        "block", F.col("block").alias("host"), F.lit(-1).alias("party")
    )
    return cross_block.unionByName(within_block)


def build_set_comparison_groups(
    sets: DataFrame, threshold: Fraction, block_tokens: int
) -> DataFrame:
    """Replicate each set from ``build_ordered_sets`` that may have a link to its ``host, party`` comparison groups."""
    # Stage first: the sets come from a Python UDF, and a second UDF in the same task would need another worker's memory.
    sets = stage_and_clean_shuffle(sets, "ordered-sets")
    sets = _split_loose_clusters(
        stage_and_clean_shuffle(_add_prefix_lengths(sets, threshold), "prefixed-sets")
    )
    docs_per_block = min(
        max(sets.count() // get_shuffle_partitions(sets), MIN_BLOCK_DOCUMENTS),
        MAX_BLOCK_DOCUMENTS,
    )
    sets = sets.withColumn(
        "weight", F.greatest("size", F.lit(block_tokens // docs_per_block))
    )
    clusters = sets.groupBy("home").agg(
        *(
            F.count("*").alias("n_sets"),
            F.sum("weight").alias("weight"),
            F.min("n_matches").alias("n_matches"),
        ),
        *(F.min("size").alias("smallest"), F.max("size").alias("largest")),
    )
    cluster_pairs = stage_and_clean_shuffle(
        _find_candidate_cluster_pairs(sets, clusters, threshold), "neighbours"
    )
    assignments = _assign_clusters_to_blocks(clusters, cluster_pairs, block_tokens)

    sets = join_lookup(sets, assignments, "home", "inner", salt=True)
    sets = sets.withColumn(
        "block", F.xxhash64("hub", hash_bucket(F.col("n_blocks"), "id"))
    )
    comparison_plan = stage_and_clean_shuffle(
        _plan_block_comparisons(sets, assignments, cluster_pairs, block_tokens),
        "meetings",
    )
    replicated_sets = sets.join(comparison_plan, "block").withColumn(
        "is_guest", F.col("block") != F.col("host")
    )
    return replicated_sets.select(
        "host", "party", "is_guest", "id", "size", "n_copies", "tokens"
    )


def _count_prefix_matches(
    set_idx: np.ndarray, tokens: np.ndarray, n_hosts: int, n_sets: int
) -> np.ndarray:
    """Count the prefix tokens shared by each guest and host set, using an inverted index of the hosts.

    The hosts are the first ``n_hosts`` sets. If there are no other sets, the hosts are compared with each other.
    """
    first_guest = n_hosts % n_sets
    is_indexed = set_idx < n_hosts
    postings = set_idx[is_indexed][np.argsort(tokens[is_indexed], kind="stable")]
    list_lengths = np.bincount(tokens[is_indexed], minlength=tokens.max(initial=0) + 1)

    # For posting lists that cover a large fraction of the hosts, dense matrix multiplication is faster.
    is_long = list_lengths > n_hosts // 16 + 8
    in_long_list = is_long[tokens]
    incidence = np.zeros((n_sets, is_long.sum()), np.float32)
    incidence[
        set_idx[in_long_list], lengths_to_offsets(is_long)[tokens[in_long_list]]
    ] = 1
    matches = np.zeros((n_sets, n_hosts), np.int32)
    matches[first_guest:] = incidence[first_guest:] @ incidence[:n_hosts].T

    is_probe = (set_idx >= first_guest) & ~in_long_list
    guests = set_idx[is_probe]
    starts = lengths_to_offsets(list_lengths)[tokens[is_probe]]
    lengths = list_lengths[tokens[is_probe]]
    for chunk in slice_by_weight(lengths, _STEP_SIZE):
        pairs = (
            np.repeat(guests[chunk] * n_hosts, lengths[chunk])
            + postings[ranges(starts[chunk], lengths[chunk])]
        )
        np.add.at(matches.reshape(-1), pairs, np.int32(1))
    return matches


def _verify_comparison_group(group: pa.Table, threshold: Fraction) -> pa.Table:
    """Verify and aggregate the links between a host block and its guests, or within the block if it has no guests."""
    group = group.sort_by("is_guest")
    n_sets = len(group)
    n_hosts = group["is_guest"].to_pylist().count(False)
    sizes, (tokens, offsets) = group["size"].to_numpy(), from_list_array(
        group["tokens"]
    )
    frequencies = np.split(decode_frequencies(tokens), offsets[1:-1])
    prefix_lengths = np.fromiter(
        map(adaptive_prefix, frequencies, _ceil_multiply(sizes, threshold)), np.int64
    )
    set_idx = offsets_to_parent_indices(offsets)
    prefix_stops = offsets[:-1] + prefix_lengths
    last_in_prefix = tokens[prefix_stops - 1]
    suffix_lengths = offsets[1:] - prefix_stops
    in_prefix = np.arange(len(tokens)) < prefix_stops[set_idx]

    # Only tokens that occur in at least two of these sets can match. Keep those and renumber them from 0.
    tokens = pd.factorize(tokens)[0]
    is_repeated = np.bincount(tokens) > 1
    keep_mask = is_repeated[tokens]
    set_idx = set_idx[keep_mask]
    tokens = lengths_to_offsets(is_repeated)[tokens[keep_mask]]
    in_prefix = in_prefix[keep_mask]

    matches = _count_prefix_matches(
        set_idx[in_prefix], tokens[in_prefix], n_hosts, n_sets
    )
    bitsets = np.zeros((n_sets, is_repeated.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (set_idx, tokens // 64),
        np.uint64(1) << (tokens % 64).astype(np.uint64),
    )

    accumulator = LinkAccumulator(group)
    all_guests, all_hosts = np.nonzero(np.tril(matches, -1))
    pairs_per_chunk = max(_STEP_SIZE // max(bitsets.shape[1], 8), 1)
    for start in range(0, len(all_guests), pairs_per_chunk):
        guests = all_guests[start : start + pairs_per_chunk]
        hosts = all_hosts[start : start + pairs_per_chunk]
        min_overlap = _ceil_multiply(
            sizes[guests] + sizes[hosts], threshold / (1 + threshold)
        )

        # Any further overlap must come from the suffix of the set whose prefix ends first in token order.
        max_extra_overlap = suffix_lengths[
            np.where(last_in_prefix[guests] < last_in_prefix[hosts], guests, hosts)
        ]
        is_candidate = matches[guests, hosts] >= min_overlap - max_extra_overlap
        guests = guests[is_candidate]
        hosts = hosts[is_candidate]
        min_overlap = min_overlap[is_candidate]
        is_link = (
            np.bitwise_count(bitsets[guests] & bitsets[hosts]).sum(
                axis=1, dtype=np.int64
            )
            >= min_overlap
        )
        accumulator.add(guests[is_link], hosts[is_link])
    return accumulator.to_table()


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_tokens: int = 1 << 19,
    hot_from: int = 1024,
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity greater than or equal to ``threshold``.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A set holds the distinct sequences of
    ``n_words`` words, compared by 64-bit hash; a shorter text is a single shingle. Texts are never truncated.

    Returns one row per id: the id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (directly linked documents, including exact duplicates). Null, empty and blank texts have no shingles
    and no links. Rows with a null id are dropped. Duplicate rows count once, and an id with conflicting shingle sets
    gets no links. Other columns are ignored, and an empty table gives an empty result.

    ``block_tokens`` bounds task memory and ``hot_from`` controls which shingles are salted. Neither affects the result.
    """
    if not 0 < threshold <= 1 or n_words < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    threshold_ratio = Fraction(threshold).limit_denominator(1_000_000)
    duplicate_classes, sets = build_ordered_sets(
        select_id_and_text(docs, id_column, text_column),
        n_words,
        threshold_ratio,
        hot_from,
    )

    def verify_group(group: pa.Table) -> pa.Table:
        return finalize_group_result(
            _verify_comparison_group(group, threshold_ratio), group
        )

    link_stats = (
        build_set_comparison_groups(sets, threshold_ratio, block_tokens)
        .groupBy("host", "party")
        .applyInArrow(verify_group, LINK_STATS_SCHEMA)
    )
    components = duplicate_classes.resolve(
        stage_and_clean_shuffle(link_stats, "link-tallies")
    )
    return components.select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    n_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of ``jaccard_join``, with all its columns.

    Texts without words belong to no group and are kept, as are rows with a null id. Rows that share an id are
    deduplicated, keeping the first when sorted by text and then by the other values. An empty table stays empty.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    doc_id = resolve_column(docs, id_column).cast("long")
    near_duplicates = (
        jaccard_join(texts, threshold, n_words, "id")
        .where("id != component_id")
        .select("id")
    )
    near_duplicates = stage_and_clean_shuffle(near_duplicates, "copies")
    deduplicated = docs.join(
        near_duplicates, doc_id == near_duplicates["id"], "left_anti"
    )

    # Only sort the rows whose id occurs more than once.
    repeated_ids = stage_and_clean_shuffle(
        texts.dropna(subset="id").groupBy("id").count().where("count > 1"),
        "repeated-ids",
    )
    if repeated_ids.isEmpty():
        return deduplicated
    rank_column = unique_column_name(docs, "turn")
    row_struct = F.struct(*(resolve_column(docs, name) for name in docs.columns))
    id_window = Window.partitionBy(doc_id).orderBy(
        resolve_column(docs, text_column).asc_nulls_last(), F.to_json(row_struct)
    )
    ranked = deduplicated.join(
        repeated_ids, doc_id == repeated_ids["id"], "left_semi"
    ).withColumn(rank_column, F.row_number().over(id_window))
    return deduplicated.join(
        repeated_ids, doc_id == repeated_ids["id"], "left_anti"
    ).union(ranked.where(F.col(rank_column) == 1).drop(rank_column))
