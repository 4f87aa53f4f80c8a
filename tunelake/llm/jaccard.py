"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Deduplicate identical sets into equivalence classes, and prune classes with too few shared shingles to link.
2. Partition the rest into size-bounded groups of similar sets, and materialize each group's token union.
3. Select as candidates only the groups whose upper bound reaches the threshold: a set's overlap with any member
   of a group is at most its overlap with the group's union.
4. Compare each candidate group with a block of its query sets in one task. Tasks emit link counts and a spanning
   forest, never the individual pairs.

Counting all links among many near-duplicates of one text takes quadratic time. Deduplication needs only the
connected components, so it first clusters these skewed sets in linear time and then skips further comparisons
between groups of the same cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tunelake.llm.arrays import lookup_sorted, run_starts, flatten_list_array
from tunelake.llm.components import connected_components
from tunelake.llm.frames import (
    select_deduplicated,
    repartition_and_group,
    materialize_with_cleanup,
    materialize_with_metrics,
    deduplicate_by_key,
)
from tunelake.llm.shingles import shared_shingles
from tunelake.session import release_checkpoints

# Approximate token budget per set, used to size groups and blocks of query sets.
_TOKENS_PER_SET = 512
# Tokens in at most this many groups are cheap to look up, so more of them are used to tighten a bound.
_RARE_TOKEN_THRESHOLD = 8
_COLUMNS_PER_BLOCK = 2048
_SET_COLUMNS = ("doc_id", "n_shingles", "copies", "tokens")


def _estimate_load() -> Column:
    return greatest(size("tokens") / _TOKENS_PER_SET, lit(1.0))


def _deduplicate_sets(sets: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the materialized distinct sets that could link, with `copies` counts, and a document-to-class mapping."""
    all_shared = size("tokens") == col("n_shingles")
    signature = when(all_shared, sha2(col("tokens").cast("string"), 256)).otherwise(
        col("doc_id").cast("string")
    )
    eligible = sets.filter(
        (col("n_shingles") > 0)
        & (100 * size("tokens").cast("long") >= percent * col("n_shingles"))
    )
    signatures = materialize_with_cleanup(
        eligible.select("doc_id", signature.alias("signature"))
    )
    classes = materialize_with_cleanup(
        signatures.groupBy("signature").agg(
            F.min("doc_id").alias("class_id"), count("*").alias("copies")
        )
    )
    representatives = eligible.join(
        classes.select(col("class_id").alias("doc_id"), "copies"), "doc_id"
    )
    return materialize_with_cleanup(
        representatives.select(*_SET_COLUMNS)
    ), signatures.join(classes, "signature").drop("signature")


def _assign_partitions(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Add each key's required partition count (`parts`) and each row's hash partition (`part`)."""
    partition_counts = (
        df.groupBy(key)
        .agg(ceil(F.sum("load") / capacity).alias("parts"))
        .hint("rebalance")
    )
    return df.join(partition_counts, key).withColumn(
        "part", pmod(xxhash64("doc_id", key), col("parts"))
    )


def _assign_groups(labelled: DataFrame, sets_per_group: int) -> DataFrame:
    """Hash-partition the sets of each `label` and assign a `group` id to each (label, part) pair."""
    partitioned = _assign_partitions(
        labelled.withColumn("load", _estimate_load()), "label", sets_per_group
    )
    return partitioned.withColumn("group", xxhash64("label", "part"))


def partition_sets(sets: DataFrame, sets_per_group: int) -> DataFrame:
    """Assign a `group` by minimum token (MinHash), which two sets share with probability equal to their similarity."""
    return _assign_groups(sets.withColumn("label", col("tokens")[0]), sets_per_group)


def group_unions(members: DataFrame) -> DataFrame:
    """Build the token-group matrix: one row per group with its distinct `tokens` and its min and max set size."""
    union = array_distinct(flatten(collect_list("tokens"))).alias("tokens")
    return members.groupBy("group").agg(
        union, F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )


def qualifying_groups(members: DataFrame, unions: DataFrame, percent: int) -> DataFrame:
    """Materialize (doc_id, load, group) for every other group where a set could have a match at least as large.

    Uses prefix filtering: each set probes the matrix with its rarest tokens, more of them than a match may miss.
    Its overlap with a group is then at most the hits plus the unprobed tokens, so boilerplate is rarely probed.
    """
    postings = unions.select(
        explode("tokens").alias("token"), col("group").alias("other"), "least", "most"
    )
    token_frequencies = materialize_with_cleanup(
        postings.groupBy("token")
        .agg(count("*").alias("breadth"))
        .filter(col("breadth") > 1)
    )
    cross_group_tokens = (
        members.select("doc_id", explode("tokens").alias("token"))
        .join(token_frequencies, "token")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("breadth", "token"))).alias("outward"))
        .join(members.select("doc_id", "n_shingles", "load", "group"), "doc_id")
        .withColumn(
            "needed",
            expr(
                f"(2 * {percent} * n_shingles + 99 + {percent}) DIV (100 + {percent})"
            ),
        )
        .withColumn("spare", (size("outward") - col("needed")).cast("int"))
        .filter(col("spare") >= 0)
    )
    max_misses = col("spare")
    prefix = F.filter(
        "outward",
        lambda entry, i: (i <= max_misses)
        | (i <= 2 * max_misses) & (entry["breadth"] <= _RARE_TOKEN_THRESHOLD),
    )
    probes = cross_group_tokens.withColumn("outward", prefix["token"]).select(
        "doc_id",
        "n_shingles",
        "load",
        "group",
        (size("outward") - max_misses).alias("hits"),
        explode("outward").alias("token"),
    )
    size_filter = (col("most") >= col("n_shingles")) & (
        percent * col("least") <= 100 * col("n_shingles")
    )
    hits = probes.join(postings, "token").filter(
        (col("other") != col("group")) & size_filter
    )
    qualified = (
        hits.groupBy("doc_id", "load", "hits", "other")
        .count()
        .filter(col("count") >= col("hits"))
    )
    candidates = materialize_with_cleanup(
        qualified.select("doc_id", "load", col("other").alias("group"))
    )
    release_checkpoints(token_frequencies)
    return candidates


def _iter_incidence_blocks(
    rows: np.ndarray, columns: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, dense block) for each column block of a sparse binary matrix, omitting all-zero rows."""
    order = np.argsort(columns // _COLUMNS_PER_BLOCK, kind="stable")
    boundaries = np.searchsorted(
        columns[order] // _COLUMNS_PER_BLOCK,
        np.arange(1, -(-width // _COLUMNS_PER_BLOCK)),
    )
    for entries in np.split(order, boundaries):
        nonzero_rows = rows[entries][run_starts(rows[entries])]
        block = np.zeros(
            (len(nonzero_rows), min(width, _COLUMNS_PER_BLOCK)), np.float32
        )
        block[
            np.searchsorted(nonzero_rows, rows[entries]),
            columns[entries] % _COLUMNS_PER_BLOCK,
        ] = 1
        yield nonzero_rows, block


def _intersection_sizes(sets: pa.Table, is_member: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every set (rows) with every group member (columns)."""
    tokens, counts = flatten_list_array(sets["tokens"])
    rows = np.repeat(np.arange(len(sets)), counts)
    union, first_idx = np.unique(tokens[is_member[rows]], return_index=True)
    positions, in_union = lookup_sorted(union, tokens)
    # Order columns by first occurrence to keep blocks small when members are dissimilar.
    columns = np.argsort(np.argsort(first_idx))[positions[in_union]]
    overlaps = np.zeros((len(sets), is_member.sum()), np.int64)
    member_idx = np.cumsum(is_member) - 1
    for block_rows, block in _iter_incidence_blocks(
        rows[in_union], columns, len(union)
    ):
        member_mask = is_member[block_rows]
        overlaps[np.ix_(block_rows, member_idx[block_rows[member_mask]])] += (
            block @ block[member_mask].T
        ).astype(np.int64)
    return overlaps


def _find_group_links(sets: pa.Table, percent: int) -> pa.Table:
    """Link query sets to larger members. Return each linked set's link count and its local component's minimum id."""
    if len(sets) < 2:
        return pa.table({})
    ids, sizes, copies, is_member, is_query = (
        sets[name].to_numpy() for name in (*_SET_COLUMNS[:3], "is_member", "asks")
    )
    members = np.flatnonzero(is_member)
    overlaps = _intersection_sizes(sets, is_member)
    rank = np.argsort(np.lexsort((ids, sizes)))
    adjacency = (100 + percent) * overlaps >= percent * (
        sizes[:, None] + sizes[members]
    )
    adjacency &= is_query[:, None] & (rank[:, None] < rank[members])
    link_counts = adjacency @ copies[members]
    link_counts[members] += copies @ adjacency
    roots, prev_roots = ids.copy(), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots.copy()
        roots[members] = np.where(adjacency, roots[:, None], roots[members]).min(axis=0)
        roots = np.minimum(
            roots, np.where(adjacency, roots[members], roots[:, None]).min(axis=1)
        )
    return pa.table({"doc_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _compare_groups(
    members: DataFrame, candidates: DataFrame, percent: int, sets_per_group: int
) -> DataFrame:
    """Compare each group with itself and its query sets, replicating the group across the query partitions."""

    def compare_group(sets: pa.Table) -> pa.Table:
        return _find_group_links(sets, percent)

    partitioned = _assign_partitions(candidates, "group", sets_per_group)
    queries = partitioned.select("doc_id", "group", "part").join(
        members.select(*_SET_COLUMNS), "doc_id"
    )
    part_ids = explode(sequence(lit(0).cast("long"), coalesce("parts", lit(1)) - 1))
    part_counts = partitioned.select("group", "parts").distinct()
    replicas = (
        members.select(*_SET_COLUMNS, "group")
        .join(part_counts, "group", "left")
        .withColumn("part", part_ids)
    )
    replicas = replicas.select(
        *queries.columns, lit(True).alias("is_member"), (col("part") == 0).alias("asks")
    )
    combined = replicas.unionByName(
        queries.withColumns({"is_member": lit(False), "asks": lit(True)})
    )
    return repartition_and_group(combined, "group", "part").applyInArrow(
        compare_group, "doc_id long, root long, links long"
    )


def _find_all_links(members: DataFrame, percent: int, sets_per_group: int) -> DataFrame:
    """Materialize (doc_id, root, links) rows that span every component and count every link."""
    unions = materialize_with_cleanup(group_unions(members))
    candidates = qualifying_groups(members, unions, percent)
    links = materialize_with_cleanup(
        _compare_groups(members, candidates, percent, sets_per_group)
    )
    release_checkpoints(unions, candidates)
    return links


def regroup_by_cluster(
    skewed: DataFrame, percent: int, sets_per_group: int
) -> DataFrame:
    """Cluster, regroup and materialize the sets of multi-partition labels. Connected sets share a `family` id.

    A label's partitions form a binary tree, and each is compared only with itself and its parent. Each cluster is
    identified by its minimum doc_id and gets its own groups. Sets with no links in this pass have a null `family`.
    """
    parent = xxhash64("label", expr("(part - 1) DIV 2")).alias("group")
    candidates = skewed.filter(col("part") > 0).select("doc_id", "load", parent)
    components = connected_components(
        _compare_groups(skewed, candidates, percent, sets_per_group).select(
            "doc_id", "root"
        )
    )
    clustered = skewed.join(components.toDF("doc_id", "family"), "doc_id", "left")
    return materialize_with_cleanup(
        _assign_groups(
            clustered.select(
                *_SET_COLUMNS, "family", xxhash64("label", "family").alias("label")
            ),
            sets_per_group,
        )
    )


def find_cross_cluster_candidates(members: DataFrame, percent: int) -> DataFrame:
    """Run `qualifying_groups` with one matrix row per cluster, so that a set's own cluster is never a candidate."""
    is_clustered = isnotnull("family")
    merged = members.withColumn(
        "group", when(is_clustered, col("label")).otherwise(col("group"))
    )
    # Cluster size is unbounded, so store its union as one row per token.
    cluster_unions = (
        merged.filter(is_clustered)
        .select("group", "n_shingles", explode("tokens").alias("token"))
        .groupBy("group", "token")
        .agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
        .select("group", array("token").alias("tokens"), "least", "most")
    )
    unions = materialize_with_cleanup(
        group_unions(merged.filter(~is_clustered)).unionByName(cluster_unions)
    )
    qualified = qualifying_groups(merged, unions, percent)
    cluster_groups = (
        members.filter(is_clustered)
        .select(col("label").alias("group"), col("group").alias("opened"))
        .distinct()
    )
    expanded = qualified.join(cluster_groups, "group", "left").withColumn(
        "group", coalesce("opened", "group")
    )
    candidates = materialize_with_cleanup(expanded.select(*qualified.columns))
    release_checkpoints(unions, qualified)
    return candidates


def _find_spanning_links(
    members: DataFrame, percent: int, sets_per_group: int
) -> DataFrame:
    """Materialize (doc_id, root) rows that span every component, skipping most intra-cluster links."""
    is_skewed = col("parts") > 1
    clusters = regroup_by_cluster(members.filter(is_skewed), percent, sets_per_group)
    regrouped = clusters.unionByName(
        members.filter(~is_skewed), allowMissingColumns=True
    )
    candidates = find_cross_cluster_candidates(regrouped, percent)
    group_links = _compare_groups(
        regrouped, candidates, percent, sets_per_group
    ).select("doc_id", "root")
    links = materialize_with_cleanup(
        group_links.union(clusters.select("doc_id", "family").dropna())
    )
    release_checkpoints(clusters, candidates)
    return links


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    return shared_shingles(texts, shingle_words)


def similar_documents(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    sets_per_group: int = 1024,
) -> DataFrame:
    """Return `n_shingles`, `component_id` (the connected component's minimum id) and `n_links` for each doc_id.

    Each document is represented by the set of 64-bit hashes of its `shingle_words`-word shingles, taken from the
    full `text` split on whitespace with A-Z lowercased. A shorter text yields a single shingle. Two documents are
    linked when their Jaccard similarity is at least `percent` percent. A task compares at most about
    `sets_per_group` members with as many query sets; this setting does not affect the result.

    Texts that are null or contain no words have an empty set and no links. Rows with a null doc_id are dropped,
    and the rest are deduplicated by doc_id. Other columns are ignored, and empty input produces empty output.
    """
    sets = _build_shingle_sets(
        select_deduplicated(docs, "doc_id", "text"), shingle_words, percent
    )
    distinct_sets, classes = _deduplicate_sets(sets, percent)
    members = materialize_with_cleanup(partition_sets(distinct_sets, sets_per_group))
    links = _find_all_links(members, percent, sets_per_group)
    release_checkpoints(distinct_sets, members)
    components = connected_components(links.select("doc_id", "root")).withColumnRenamed(
        "node", "class_id"
    )
    link_counts = links.groupBy(col("doc_id").alias("class_id")).agg(
        F.sum("links").alias("links")
    )
    doc_stats = classes.join(
        components.join(link_counts, "class_id").hint("rebalance"), "class_id", "left"
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))
    return sets.join(doc_stats, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "class_id", "doc_id").alias("component_id"),
        n_links.alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    sets_per_group: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest doc_id in each component of `similar_documents`.

    Texts that are null or contain no words are kept. Rows with a null doc_id are dropped, and among rows with the
    same doc_id the greatest text is kept. Other columns pass through, and empty input produces empty output.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    sets = _build_shingle_sets(
        unique_docs.select(col("doc_id").cast("long"), "text"), shingle_words, percent
    )
    distinct_sets, classes = _deduplicate_sets(sets, percent)
    members, metrics = materialize_with_metrics(
        partition_sets(distinct_sets, sets_per_group),
        crowded=count_if(col("parts") > 1),
    )
    release_checkpoints(sets, distinct_sets)
    links = (_find_spanning_links if metrics["crowded"] else _find_all_links)(
        members, percent, sets_per_group
    )
    exact_duplicates = classes.filter(col("doc_id") != col("class_id")).select("doc_id")
    near_duplicates = connected_components(links.select("doc_id", "root")).filter(
        col("node") != col("component")
    )
    release_checkpoints(members, links)
    # The duplicate ids grow with the corpus, so never broadcast them; a shuffle hash join avoids sorting the texts.
    duplicate_ids = exact_duplicates.union(near_duplicates.select("node")).hint(
        "shuffle_hash"
    )
    return unique_docs.join(duplicate_ids, "doc_id", "anti").select(
        *(f"`{name}`" for name in docs.columns)
    )
