"""An exact Jaccard self-join on word shingles, using grouped prefix filtering.

With shingles ordered from rare to common, two sets can be similar only if their *prefixes* share
a shingle. Sets with the same size and prefix pass and fail the same filters, so they are collapsed
into a *group* (Bouros, Ge and Mamoulis, VLDB 2012). Pairs of groups are filtered by size and by
position, and only then expanded into pairs of members, whose intersections are counted.

A large cluster of near-duplicates has too many edges to enumerate, and only a few are needed to
find the connected components:

* Sets of equal size that differ only in their unshared shingles form an equivalence class
  (``kin``). They have the same neighbours, so only one representative (``eldest``) is joined.
* Every set is first compared with one central set, its *hub*, and sets that are linked to the same
  hub are never compared with each other. All other candidates are, so no component is split.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    get,
    isnull,
    least,
    lit,
    posexplode,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from cartload.llm.shingle_sets import build_shingle_sets, max_missing_shingles
from cartload.llm.text import DOCUMENT_KEY, document_key, with_document_struct
from cartload.operators.components import connected_components
from cartload.operators.skew import skew_join
from cartload.storage.scratch import Save, materialize, working_tables

# The columns that the size and position filters need for each shingle in a group's prefix.
_POSTING_KEY = ["shingle", "size", "remaining"]


def jaccard_join(
    docs: DataFrame, *, shingle_words: int = 5, threshold: float = 0.8
) -> JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle. A
    text that is null or has no words has an empty set and matches nothing, not even another one.
    """
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    if not 0 < exact_threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words must be positive"
        )
    members, sets = build_shingle_sets(docs, shingle_words, exact_threshold)
    return JaccardJoin(members, sets, exact_threshold)


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus's similarity graph. ``members`` and ``sets`` come from ``build_shingle_sets``."""

    members: DataFrame
    sets: DataFrame
    threshold: Fraction

    def links(self) -> DataFrame:
        """Return all edges between distinct sets: ``left``, ``right``, ``n_common``, ``n_union``.

        Endpoints are ``members.set_id`` values; documents with the same ``set_id`` are all linked.
        """
        with working_tables(self.sets.sparkSession) as save:
            grouped = save(self._grouped())
            postings = save(_build_prefix_postings(grouped)).withColumn(
                "pivot", lit(None).cast("long")
            )
            singleton_labels = grouped.withColumn("label", col("set_id"))
            return materialize(
                self._links_across_labels(postings, singleton_labels, save)
            )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` per input row.

        ``component_id`` is the smallest id in the connected component, including the row's own. It
        is null only if every id in the component is null.
        """
        return self._components().select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("holder.doc_id", "doc_id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )

    def one_of_each_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the ``docs`` that were joined, keeping the smallest-id row per component."""
        duplicates = self._components().where("component_size > 1")
        is_kept = (col("id_hash") == col("holder.id_hash")) & (
            col("text_hash") == col("holder.text_hash")
        )
        flags = materialize(
            duplicates.select(*DOCUMENT_KEY, is_kept.alias("stays")).distinct()
        )
        flagged = with_document_struct(docs, *document_key()).join(
            flags, DOCUMENT_KEY, "left"
        )
        row_num = expr(
            f"row_number() OVER (PARTITION BY {', '.join(DOCUMENT_KEY)} ORDER BY stays)"
        )
        numbered = flagged.where("stays IS NOT FALSE").withColumn("copy", row_num)
        return numbered.where("stays IS NULL OR copy = 1").select("document.*")

    def _components(self) -> DataFrame:
        """Return the members with their component's first row (``holder``), null for empty sets."""
        with working_tables(self.sets.sparkSession) as save:
            labels = connected_components(self._spanning_links(save)).toDF(
                "set_id", "component"
            )
            sort_key = struct(isnull("doc_id").alias("no_id"), "doc_id", *DOCUMENT_KEY)
            labelled = save(
                skew_join(
                    self.members,
                    save(labels),
                    "set_id",
                    spread_by=DOCUMENT_KEY,
                    how="left",
                )
                .withColumn("component", coalesce("component", "set_id"))
                .drop("set_id")
            )
            summaries = labelled.groupBy("component").agg(
                F.min(sort_key).alias("holder"), count("*").alias("component_size")
            )
            return materialize(
                skew_join(
                    labelled, summaries, "component", spread_by=DOCUMENT_KEY, how="left"
                )
            )

    def _grouped(self) -> DataFrame:
        """Compute each set's ``group``, ``kin``, ``centrality`` and shared ``prefix`` shingles."""
        n_unshared = col("size") - size("shared")
        prefix_length = max_missing_shingles(self.threshold) + 1 - n_unshared
        prefixed = self.sets.withColumn(
            "prefix", F.slice("shared", 1, prefix_length.cast("int"))
        )
        return prefixed.select(
            *("set_id", "size", "prefix"),
            size("shared").cast("long").alias("n_shared"),
            _digest("size", "prefix").alias("group"),
            _digest("size", "shared").alias("kin"),
            _centrality().alias("centrality"),
        )

    def _spanning_links(self, save: Save) -> DataFrame:
        """Return a reduced edge set with the same connected components as the full graph.

        Equivalent sets share a component if they are similar to each other or to any third set.
        """
        grouped = save(self._grouped())
        representatives = grouped.groupBy("kin").agg(F.min("set_id").alias("eldest"))
        grouped = save(skew_join(grouped, representatives, "kin", spread_by=["set_id"]))
        edges = self._links_by_hubs(grouped.where("set_id = eldest"), save)

        linked = edges.selectExpr(
            "explode(array(`left`, `right`)) AS eldest", "true AS is_linked"
        )
        other_sets = grouped.where("set_id != eldest")
        joined = skew_join(
            other_sets, linked.distinct(), "eldest", spread_by=["set_id"], how="left"
        )
        are_similar = self._enough(col("n_shared"), 2 * col("size"))
        return edges.union(
            joined.where(col("is_linked") | are_similar)["set_id", "eldest"]
        )

    def _links_by_hubs(self, grouped: DataFrame, save: Save) -> DataFrame:
        """Return each set's edge to its hub, plus all edges between sets that don't share a hub."""
        postings = save(_build_prefix_postings(grouped))
        most_central = F.max(struct("leader", "size", "remaining")).alias("top")
        pivots = postings.groupBy("shingle").agg(most_central)
        postings = save(skew_join(postings, pivots, "shingle", spread_by=["group"]))

        is_candidate = self._may_link(col("top.size"), col("top.remaining"))
        hub = F.max(when(is_candidate, col("top.leader")).otherwise(col("leader")))
        hubs = postings.groupBy("group").agg(hub["set_id"].alias("right"))
        pairs = skew_join(grouped, hubs, "group", spread_by=["set_id"])
        pairs = save(
            pairs.selectExpr("set_id AS `left`", "`right`").where("`left` != `right`")
        )
        hub_edges = save(self._verified(pairs).select("left", "right"))

        with_hubs = grouped.join(hub_edges.toDF("set_id", "hub"), "set_id", "left")
        labels = save(
            with_hubs.selectExpr("set_id", "`group`", "coalesce(hub, set_id) AS label")
        )
        postings = postings.withColumn("pivot", col("top.leader.set_id"))
        cross_hub_edges = self._links_across_labels(postings, labels, save)
        return hub_edges.unionByName(save(cross_hub_edges.select("left", "right")))

    def _links_across_labels(
        self, postings: DataFrame, labels: DataFrame, save: Save
    ) -> DataFrame:
        """Return all edges between sets with different labels.

        Sets with the same group and label form a *cell*. If two cells have different labels, at
        least one label differs from the shingle's ``pivot``, so only such cells are on the probe
        side. They are first joined to the shingle's distinct posting keys, so they are never
        paired with groups that the filters rule out.
        """
        members = labels.select("set_id", struct("group", "label").alias("cell"))
        cells = members.select("cell.group", "cell").distinct()
        cell_postings = save(
            postings.join(cells, "group").select(*_POSTING_KEY, "pivot", "cell")
        )

        join_keys = ["shingle", "other_size", "other_remaining"]
        posting_keys = cell_postings.select(_POSTING_KEY).distinct().toDF(*join_keys)
        probes = cell_postings.where(~col("cell.label").eqNullSafe(col("pivot")))
        candidates = skew_join(
            probes, posting_keys, "shingle", spread_by=["cell"]
        ).where(self._may_link(col("other_size"), col("other_remaining")))
        candidates = save(candidates.select("cell", *join_keys))
        other_cells = cell_postings.select(*_POSTING_KEY, "cell").toDF(
            *join_keys, "partner"
        )
        cell_pairs = (
            skew_join(candidates, other_cells, join_keys, spread_by=["cell"])
            .where("cell.label != partner.label")
            .selectExpr(
                "least(cell, partner) AS cell", "greatest(cell, partner) AS partner"
            )
            .distinct()
        )
        left_expanded = save(
            cell_pairs.join(members.toDF("left", "cell"), "cell").drop("cell")
        )
        right_members = members.toDF("right", "partner")
        pairs = skew_join(left_expanded, right_members, "partner", spread_by=["left"])
        return self._verified(save(pairs.select("left", "right")))

    def _may_link(self, other_size: Column, other_remaining: Column) -> Column:
        """Apply the size and position filters: assuming this is the first shingle two sets share,
        check that both have enough shingles remaining to reach the threshold."""
        return self._enough(
            least("remaining", other_remaining), col("size") + other_size
        )

    def _enough(self, n_common: Column, total_size: Column) -> Column:
        numerator, denominator = self.threshold.as_integer_ratio()
        return n_common * denominator >= (total_size - n_common) * numerator

    def _verified(self, pairs: DataFrame) -> DataFrame:
        joined = pairs
        for side, other_side in (("left", "right"), ("right", "left")):
            sets = self.sets.select("set_id", struct("size", "shared")).toDF(
                side, f"{side}_set"
            )
            joined = skew_join(
                joined, sets, side, spread_by=[other_side], keys_like=pairs
            )
        n_common = size(array_intersect("left_set.shared", "right_set.shared")).cast(
            "long"
        )
        total_size = col("left_set.size") + col("right_set.size")
        return joined.where(self._enough(n_common, total_size)).select(
            "left",
            "right",
            n_common.alias("n_common"),
            (total_size - n_common).alias("n_union"),
        )


def _digest(*columns: str) -> Column:
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def _centrality() -> Column:
    """Score how central a set is among its near-duplicates. This affects only performance.

    The original text's shingles all have similar frequencies, so it scores high. Edits add rarer
    shingles, boilerplate adds more common ones, and truncation leaves fewer.
    """
    median = get("frequencies", shiftright(size("frequencies"), 1))
    n_near_median = size(
        F.filter("frequencies", lambda n: n.between(median / 2, median * 2))
    )
    return n_near_median - (col("size") - n_near_median)


def _build_prefix_postings(grouped: DataFrame) -> DataFrame:
    """Return one row per group and prefix shingle.

    ``remaining`` counts the shingles from that position to the end of the set, inclusive.
    """
    groups = grouped.groupBy("group", "size", "n_shared", "prefix").agg(
        F.max(struct("centrality", "set_id")).alias("leader")
    )
    exploded = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    remaining = (col("n_shared") - col("position")).alias("remaining")
    return exploded.select("group", "leader", "shingle", "size", remaining)
