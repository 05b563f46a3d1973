"""Group near-duplicate documents using an exact Jaccard similarity join on word shingles.

Exact duplicates are joined as a single set. Sets are indexed by the signatures from ``prefixes``,
and candidates sharing a signature are verified on their shingles. A near-duplicate group has too
many pairs to enumerate, so candidates are generated in two passes that preserve connectivity:

1. Pair every set with the most central set for each of its signatures. This connects a group
   using a number of pairs linear in its size.
2. Where a signature still spans multiple components, verify their sets against each other:
   pairwise if there are few, otherwise with ``set_blocks``. Pairs within a large component cannot
   change the result and are skipped.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specimill.llm.prefixes import PrefixScheme
from specimill.llm.set_blocks import (
    find_links_in_buckets,
    count_links_within_components,
)
from specimill.llm.shingles import ShingleSet, map_ordered_sets
from specimill.llm.texts import WORD_PATTERN, to_list_array
from specimill.operators.graphs import connected_components
from specimill.operators.grouping import broadcast_if_small
from specimill.scratch import materialize

_SETS = """digest binary, set_id long, size long, centrality double, shared array<long>,
    signatures array<long>, reaches array<int>"""
# Maximum number of other sets that a set is paired with per signature.
_CROWD = 32
# ID of the comparison group (``party``) that pools the sets of all small components.
_POOL = -1


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    scheme: PrefixScheme = PrefixScheme(),
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``text`` is split on ASCII whitespace and A-Z is lowercased. Each document becomes a set of
    distinct shingles of ``shingle_words`` words, compared by 64-bit hash; a shorter text is a
    single shingle. Two documents are linked if their Jaccard similarity is at least
    ``scheme.percent`` percent. ``component_id`` is the smallest id in the document's connected
    component, including its own.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to each one.
    No pairs are materialized, but runtime is quadratic in the number of distinct texts per group.

    Null, empty or blank text has no shingles and no links. Rows with duplicate ids are separate
    documents, and ``component_id`` is null only if every id in the component is null.
    """
    has_words = F.col("text").rlike(WORD_PATTERN)
    members = materialize(
        docs.select(
            "doc_id",
            F.when(has_words, F.unhex(F.sha2("text", 256))).alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
    )
    (text_bytes,) = members.agg(F.sum("bytes")).first()
    texts = docs.select("text").where(has_words)
    index_block = partial(_index_block, scheme)
    sets = materialize(
        map_ordered_sets(texts, text_bytes or 0, shingle_words, index_block, _SETS)
    )

    indexed = sets.where("size(reaches) > 0")
    components = _compute_components(
        _verified(_pairs_with_centres(indexed), indexed, scheme.percent)
    )
    cross_links = materialize(
        _find_cross_component_links(
            _with_comparison_groups(indexed, components), scheme.percent
        )
    )
    if not cross_links.isEmpty():
        components = _compute_components(cross_links.union(components))
    set_stats = sets.selectExpr("digest", "set_id", "size AS n_shingles")
    if count_links:
        set_stats = _with_link_counts(
            set_stats, members, indexed.join(components, "set_id"), scheme
        )
    return _assign_document_components(members, set_stats, components)


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose id is not the smallest in its group.

    Rows with the same id are kept or dropped together. Rows with a null id are always kept.
    """
    duplicates = materialize(groups.where("doc_id != component_id").select("doc_id"))
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _index_block(scheme: PrefixScheme, block: int, sets: list[ShingleSet]) -> pa.Table:
    """Index a block of sets. Shingles unique to one set never overlap, so they are only counted."""
    digests = [hashlib.sha256(s.text).digest() for s in sets]
    shared, signatures, reaches = [], [], []
    for s in sets:
        num_unique = np.searchsorted(s.frequencies, 2)
        hashes, reach = scheme.signatures(
            len(s.shingles), s.shingles[num_unique:], s.frequencies[num_unique:]
        )
        shared.append(
            (s.shingles[num_unique:] if len(hashes) else hashes).view(np.int64)
        )
        signatures.append(hashes.view(np.int64))
        reaches.append(reach)
    tie_breakers = (
        np.array([int.from_bytes(digest[:4]) for digest in digests]) * 2.0**-52
    )
    return pa.table(
        {
            "digest": digests,
            "set_id": (block << 32) + np.arange(len(sets)),
            "size": [len(s.shingles) for s in sets],
            "centrality": [np.log(s.frequencies).mean() for s in sets] + tie_breakers,
            "shared": to_list_array(shared, pa.int64()),
            "signatures": to_list_array(signatures, pa.int64()),
            "reaches": to_list_array(reaches, pa.int32()),
        }
    )


def _explode_postings(sets: DataFrame, *columns: str) -> DataFrame:
    entries = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    return sets.select("set_id", "size", *columns, entries)


def _pairs_with_centres(sets: DataFrame) -> DataFrame:
    centres = (
        _explode_postings(sets, "centrality")
        .groupBy("signature")
        .agg(
            F.max_by("set_id", "centrality").alias("centre"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("sets"),
        )
        .where("sets > 1 AND least_size <= most_reach")
    )
    return (
        _explode_postings(sets)
        .join(materialize(centres), "signature")
        .where("set_id != centre AND least_size <= reach AND size <= most_reach")
        .selectExpr(
            "least(set_id, centre) AS left", "greatest(set_id, centre) AS right"
        )
    )


def _with_comparison_groups(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component`` and comparison group ``party``: the component if large, else ``_POOL``."""
    large_components = (
        components.groupBy("component").count().where(F.col("count") > _CROWD)
    )
    groups = components.join(
        materialize(large_components), "component", "left"
    ).selectExpr("set_id", "component", "if(count IS NULL, NULL, component) AS party")
    return sets.join(broadcast_if_small(groups), "set_id", "left").withColumns(
        {
            "component": F.coalesce("component", "set_id"),
            "party": F.coalesce("party", F.lit(_POOL)),
        }
    )


def _candidate_postings(sets: DataFrame) -> DataFrame:
    """Return the postings of signatures that could link different components.

    The smaller set of a pair must have ``size <= reach``, which few still-unlinked sets do.
    """
    postings = _explode_postings(sets, "component", "party", "centrality")
    is_candidate = F.expr("min(component) != max(component) AND bool_or(size <= reach)")
    candidates = (
        postings.groupBy("signature").agg(is_candidate.alias("open")).where("open")
    )
    candidates = materialize(candidates.select("signature"))
    return materialize(
        postings.join(broadcast_if_small(candidates), "signature", "left_semi")
    )


def _candidate_group_pairs(postings: DataFrame) -> DataFrame:
    """Return the pairs of comparison groups per signature whose size bounds allow a link.

    ``party`` is the side with the smaller set. A pooled group uses its most central set as its
    bucket key (``crowd``), so signatures with mostly the same sets share a bucket.
    """
    groups = postings.groupBy("signature", "party").agg(
        F.expr(
            "struct(min(size) AS size, max(reach) AS reach, count(*) AS sets) AS bounds"
        ),
        F.expr(f"if(party = {_POOL}, max_by(set_id, centrality), party) AS crowd"),
    )
    other_groups = groups.toDF("signature", "other_party", "other", "crowd")
    return materialize(
        groups.drop("crowd")
        .join(other_groups, "signature")
        .where(f"party != other_party OR party = {_POOL}")
        .where(_may_link("bounds", "other"))
    )


def _find_cross_component_links(sets: DataFrame, percent: int) -> DataFrame:
    postings = _candidate_postings(sets)
    group_pairs = _candidate_group_pairs(postings)
    left = postings.selectExpr(
        "signature", "party", "struct(set_id, component, size, reach) AS own"
    )
    right = left.toDF("signature", "other_party", "partner")

    def select_probes(candidates: DataFrame) -> DataFrame:
        return left.join(candidates, ["signature", "party"]).where(
            _may_link("own", "other")
        )

    is_large = F.col("other.sets") > _CROWD
    pairs = (
        select_probes(group_pairs.where(~is_large))
        .join(right, ["signature", "other_party"])
        .where(
            _may_link("own", "partner") & F.expr("own.component != partner.component")
        )
        .where("(own.size, own.set_id) < (partner.size, partner.set_id)")
        .selectExpr("own.set_id AS left", "partner.set_id AS right")
    )
    links = _verified(pairs, sets, percent)
    large_group_pairs = group_pairs.where(is_large)
    if large_group_pairs.isEmpty():
        return links
    targets = right.join(large_group_pairs, ["signature", "other_party"])
    targets = targets.where(_may_link("bounds", "partner")).select(
        "crowd", "partner.set_id"
    )
    probes = select_probes(large_group_pairs).select("crowd", "own.set_id")
    return links.union(find_links_in_buckets(probes, targets, sets, percent))


def _may_link(smaller_col: str, larger_col: str) -> Column:
    """Check whether the ``size`` and ``reach`` of two struct columns allow a link."""
    left = F.col(smaller_col)
    right = F.col(larger_col)
    return (
        (left.size <= left.reach)
        & (left.size <= right.reach)
        & (right.size <= left.reach)
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    def alias_sets(side: str) -> DataFrame:
        return sets.selectExpr(
            f"set_id AS {side}", f"struct(size, shared) AS {side}_set"
        )

    overlap = F.size(F.array_intersect("left_set.shared", "right_set.shared")).cast(
        "long"
    )
    return (
        pairs.distinct()
        .join(alias_sets("left"), "left")
        .join(alias_sets("right"), "right")
        .where(
            (100 + percent) * overlap
            >= percent * F.expr("left_set.size + right_set.size")
        )
        .select("left", "right")
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return broadcast_if_small(connected_components(links).toDF("set_id", "component"))


def _with_link_counts(
    set_stats: DataFrame,
    members: DataFrame,
    linked_sets: DataFrame,
    scheme: PrefixScheme,
) -> DataFrame:
    """Add ``n_links``, counting a text's exact duplicates and all copies of similar texts."""
    copy_counts = materialize(
        members.groupBy("digest").agg(F.count("*").alias("copies"))
    )
    link_counts = count_links_within_components(
        materialize(linked_sets.join(copy_counts, "digest")), scheme.percent
    )
    return (
        set_stats.join(copy_counts, "digest")
        .join(link_counts, "set_id", "left")
        .selectExpr(*set_stats.columns, "copies - 1 + coalesce(links, 0) AS n_links")
    )


def _assign_document_components(
    members: DataFrame, set_stats: DataFrame, components: DataFrame
) -> DataFrame:
    count_cols = set_stats.drop("digest", "set_id").columns
    assigned_docs = materialize(
        members.join(set_stats.join(components, "set_id", "left"), "digest").selectExpr(
            "doc_id", *count_cols, "coalesce(component, set_id) AS component"
        )
    )
    groups = assigned_docs.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    empty_docs = members.where("digest IS NULL").selectExpr(
        "doc_id",
        *(f"0L AS {col_name}" for col_name in count_cols),
        "doc_id AS component_id",
        "1L AS component_size",
    )
    return (
        assigned_docs.join(materialize(groups), "component")
        .drop("component")
        .unionByName(empty_docs)
    )
