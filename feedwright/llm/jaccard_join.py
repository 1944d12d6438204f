"""Exact Jaccard similarity self-join of documents on their word shingles, using grouped prefix filtering.

Documents with the same size and prefix pass or fail every filter together, so they are collapsed into one group.
Group pairs are pruned with prefix, length and position filters, and only the remaining candidates are expanded into
document pairs and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.corpus import select_keyed_texts
from feedwright.llm.shingles import ShingleSets
from feedwright.scale.components import connected_components, relabel_nodes
from feedwright.scale.lookup import CheckpointedTable, checkpoint_dataframe

# Groups that share a shingle are joined in square tiles with about this many groups per side.
TILE = 1024


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows of ``docs`` whose id is null or the smallest in its connected component. Preserves all columns."""
    components = JaccardJoin.of(
        docs, width, threshold, id_column, text_column
    ).components()
    duplicates = CheckpointedTable.of(
        components.where("doc_id != component_id").select(
            F.col("doc_id").alias(id_column)
        )
    )
    return duplicates.attach(docs, [id_column], "left_anti", spread_by=[id_column]).to(
        docs.schema
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join over a corpus, providing its similar pairs (``links``) or connected ``components``."""

    sets: ShingleSets
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> JaccardJoin:
        """Build a join that matches documents whose ``width``-word shingle sets have similarity >= ``threshold``.

        Null or blank text has an empty set and matches nothing. Rows with a null id are dropped. Rows that share an
        id are treated as one document, using the largest of their sets. Shingles are compared by 64-bit hashes.
        """
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle has one word at least, and the threshold lies above 0 and at most at 1"
            )
        exact_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(
            ShingleSets.of(
                select_keyed_texts(docs, id_column, text_column), width, exact_threshold
            ),
            exact_threshold,
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives in ``sets.documents``, as ``a`` < ``b`` and ``similarity``.

        The pair count is quadratic in the size of a near-duplicate cluster. Prefer ``components`` when sufficient.
        """
        singletons = self._members().withColumn("component", F.col("doc_id"))
        return self._verified(self._pairs_across_components(singletons))

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

        The first pass compares each group with the best candidate for each of its prefix shingles, which connects
        near-duplicate clusters at a cost linear in their size. The second pass verifies every pair that passes the
        filters and is not yet connected, so no edge that would change a component is missed.
        """
        members = self._members()
        hub_pairs = CheckpointedTable.of(self._pairs_with_hubs(members))
        initial_labels = CheckpointedTable.of(
            connected_components(self._verified(hub_pairs.frame))
        )
        labelled_members = CheckpointedTable.of(
            relabel_nodes(
                members.withColumn("component", F.col("doc_id")),
                "component",
                initial_labels,
            )
        )

        remaining_pairs = hub_pairs.attach(
            self._pairs_across_components(labelled_members.frame),
            ["a", "b"],
            "left_anti",
            ["a", "b"],
        )
        component_edges = relabel_nodes(
            relabel_nodes(self._verified(remaining_pairs), "a", initial_labels),
            "b",
            initial_labels,
        )
        merged_members = relabel_nodes(
            labelled_members.frame,
            "component",
            CheckpointedTable.of(connected_components(component_edges)),
        )
        min_doc_ids = CheckpointedTable.of(
            merged_members.groupBy("component").agg(F.min("doc_id").alias("smallest"))
        )
        labels = min_doc_ids.attach(merged_members, ["component"], spread_by=["doc_id"])
        labels = CheckpointedTable.of(
            labels.selectExpr("doc_id AS node", "smallest AS component")
        )
        documents = self.sets.documents.selectExpr(
            "doc_id", "size AS n_shingles", "representative AS component_id"
        )
        return relabel_nodes(documents, "component_id", labels).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _grouped(self) -> DataFrame:
        """Add a ``group`` key. Prefixes omit unique shingles, so documents that differ only in those share a group."""
        return self.sets.profiles.frame.withColumn(
            "group", F.xxhash64("size", "prefix")
        )

    def _members(self) -> DataFrame:
        return self._grouped().select("doc_id", "group")

    def _postings(self) -> DataFrame:
        """Build an inverted index with one row per ``group`` and prefix ``shingle``.

        ``previous`` is the preceding shingle, and ``rest`` is the number of shingles from this one onwards.
        """
        groups = (
            self._grouped()
            .selectExpr("group", "size", "size(shared) AS shared", "prefix")
            .distinct()
        )
        prefix_with_previous = (
            "arrays_zip(prefix, slice(array_prepend(prefix, NULL), 1, size(prefix)))"
        )
        return groups.selectExpr(
            "group", "size", "shared", f"posexplode({prefix_with_previous})"
        ).selectExpr(
            "group",
            "size",
            "shared - pos AS rest",
            "col.prefix AS shingle",
            "col.`1` AS previous",
        )

    def _enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with ``overlap`` shingles in common meet the similarity threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= (size + other_size) * numerator
        )

    def _within_reach(self, one: Column, other: Column) -> Column:
        """Apply the position filter to the postings of two groups' first common shingle. Implies the length filter."""
        return self._enough(
            F.least(one["rest"], other["rest"]), one["size"], other["size"]
        )

    def _pairs_with_hubs(self, members: DataFrame) -> DataFrame:
        """Return candidate pairs between ``members`` and the hubs of their prefix shingles.

        A shingle's hub is the lowest-id member of the group in whose ordering that shingle appears earliest.
        """
        leaders = CheckpointedTable.of(
            members.groupBy("group").agg(F.min("doc_id").alias("leader"))
        )
        postings = leaders.attach(self._postings(), ["group"], spread_by=["group"])
        hub = F.max(
            F.struct(F.col("rest") / F.col("size"), "size", "rest", "leader")
        ).alias("hub")
        group_hub_pairs = (
            CheckpointedTable.of(postings.groupBy("shingle").agg(hub))
            .attach(postings, ["shingle"], spread_by=["group"])
            .where(self._within_reach(F.col("hub"), F.struct("size", "rest")))
            .select("group", "hub.leader")
        )
        doc_pairs = CheckpointedTable.of(group_hub_pairs.distinct()).attach(
            members, ["group"], spread_by=["doc_id"]
        )
        return _canonicalize_pairs(doc_pairs, "leader", "doc_id")

    def _pairs_across_components(self, members: DataFrame) -> DataFrame:
        """Return all pairs of ``members`` that pass the filters and belong to different components.

        A part is the subset of a group within one component. For each shingle, parts of the largest component need
        not be compared with each other, so only the remaining parts are joined against all parts.
        """
        members = members.withColumn("part", F.xxhash64("group", "component"))
        parts = CheckpointedTable.of(
            members.select("group", "component", "part").distinct()
        )
        postings = parts.attach(self._postings(), ["group"], spread_by=["group"])
        cross_component_shingles = CheckpointedTable.of(
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.max(F.struct("count", "component")).alias("largest"),
                F.sum("count").alias("all"),
            )
            .where("largest.count < all")
            .selectExpr(
                "shingle",
                "largest.component AS largest",
                f"ceil((all - largest.count) / {TILE}) AS rows",
                f"ceil(all / {TILE}) AS columns",
            )
        )
        postings = checkpoint_dataframe(
            cross_component_shingles.attach(postings, ["shingle"], spread_by=["part"])
        )
        posting = F.struct("part", "component", "size", "rest", "previous")
        left_postings = postings.where("component != largest").select(
            "shingle",
            F.pmod("part", "rows").alias("row"),
            _explode_range("columns").alias("column"),
            posting.alias("one"),
        )
        right_postings = postings.select(
            "shingle",
            _explode_range("rows").alias("row"),
            F.pmod("part", "columns").alias("column"),
            posting.alias("other"),
        )
        part_pairs = (
            left_postings.join(right_postings, ["shingle", "row", "column"])
            .where("one.component != other.component")
            # Parts with the same previous shingle were already compared on that shingle.
            .where("(one.previous = other.previous) IS NOT TRUE")
            .where(self._within_reach(F.col("one"), F.col("other")))
        )
        doc_pairs = (
            _canonicalize_pairs(part_pairs, "one.part", "other.part")
            .join(members.selectExpr("part AS a", "doc_id AS one"), "a")
            .join(members.selectExpr("part AS b", "doc_id AS other"), "b")
        )
        return _canonicalize_pairs(doc_pairs, "one", "other")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold. AQE handles join skew from documents with many candidates."""
        for side in "ab":
            shingle_sets = self.sets.profiles.frame.select("doc_id", "size", "shared")
            pairs = pairs.join(
                shingle_sets.toDF(side, f"{side}_size", f"{side}_shared").hint("merge"),
                side,
            )
        overlap = F.explode(
            F.array(F.size(F.array_intersect("a_shared", "b_shared")))
        ).alias("overlap")
        return (
            pairs.select("a", "b", "a_size", "b_size", overlap)
            .where(self._enough(F.col("overlap"), F.col("a_size"), F.col("b_size")))
            .selectExpr("a", "b", "overlap / (a_size + b_size - overlap) AS similarity")
        )


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _canonicalize_pairs(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return (
        pairs.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
        .where("a != b")
        .distinct()
    )
