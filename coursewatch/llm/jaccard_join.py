"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

Sets with the same size and prefix pass the same filters, so they are collapsed into one group.
Group pairs are filtered, expanded into candidate pairs of member sets, and then verified.

A cluster of ``n`` near-duplicates has ``n ** 2`` edges, but connected components need only ``n``.
Each set is therefore first verified against the hub (most central set) of each of its prefix
shingles. The main join then skips pairs that are already connected, which does not change the
resulting components.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    get,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from coursewatch.llm.components import connected_components
from coursewatch.llm.documents import distinct_without_rows, distinct_row_keys
from coursewatch.llm.shingle_index import ShingleIndex
from coursewatch.storage.scratch import releasing_shuffles, materialize_to_parquet

# Longer posting lists (groups sharing a prefix shingle) are salted into join slices of this size.
POSTINGS_PER_SLICE = 256


@dataclass(frozen=True)
class JaccardJoin:
    """Self-join matching documents whose shingle sets have Jaccard similarity >= ``percent`` / 100.

    Text is split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer
    words than the shingle width becomes a single shingle. Null, empty and blank texts have no
    shingles and never match. Texts are never truncated.
    """

    index: ShingleIndex
    percent: int

    @classmethod
    def of(cls, docs_df: DataFrame, width: int = 5, percent: int = 80) -> "JaccardJoin":
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("need width >= 1 and 0 < percent <= 100")
        with releasing_shuffles(docs_df.sparkSession):
            return cls(ShingleIndex.build(docs_df, width, percent), percent)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row, including duplicates.

        ``component_id`` is the smallest non-null ``doc_id`` in the connected component, or null if
        there is none. ``is_first`` flags the row with that id, and ``row_key`` identifies each row.
        Empty input produces no rows.
        """
        sets_df = self.index.sets
        with releasing_shuffles(sets_df.sparkSession):
            star_components_df = connected_components(self._verify(self._star_pairs()))
            labelled_df = _update_component_labels(
                sets_df.withColumn("label", col("set_id")), star_components_df
            )
            cross_matches_df = self._verify(
                _expand_cell_pairs(self._group_pairs(labelled_df), labelled_df)
            )
            label_edges_df = cross_matches_df.select(
                col("label_a").alias("a"), col("label_b").alias("b")
            )
            merged_components_df = connected_components(label_edges_df)

        members_df = self.index.members.withColumn("label", col("set_id"))
        members_df = _update_component_labels(
            _update_component_labels(members_df, star_components_df),
            merged_components_df,
        )
        nulls_last_key = struct(isnull("row_key.doc_id").alias("is_null"), "row_key")
        representatives_df = materialize_to_parquet(
            members_df.filter(col("size") > 0)
            .groupBy("label")
            .agg(
                F.min(nulls_last_key)["row_key"].alias("first"),
                count("*").alias("rows"),
            )
            .filter(col("rows") > 1)
        )
        representative_key = coalesce("first", "row_key")
        return members_df.join(representatives_df, "label", "left").select(
            "row_key.doc_id",
            col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            (representative_key == col("row_key")).alias("is_first"),
            "row_key",
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once, as ids ``a < b`` with ``similarity``.

        ``index.members`` maps sets to documents. Unlike :meth:`components`, the output is
        quadratic in the size of a near-duplicate cluster.
        """
        sets_df = self.index.sets.withColumn("label", col("group_id"))
        multi_set_cells_df = (
            sets_df.groupBy(_cell_key().alias("cell_a"))
            .count()
            .filter(col("count") > 1)
        )
        intra_cell_pairs_df = _expand_cell_pairs(
            multi_set_cells_df.select("cell_a", col("cell_a").alias("cell_b")), sets_df
        )
        pairs_df = _expand_cell_pairs(self._group_pairs(sets_df), sets_df).unionByName(
            intra_cell_pairs_df.filter("a < b")
        )
        ordered_pairs_df = pairs_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return self._verify(ordered_pairs_df)

    def link_counts(self) -> DataFrame:
        """Return ``doc_id`` and ``n_links``, the number of other matching rows, for every row.

        Exact duplicates are counted without generating pairs, but the cost is still that of
        :meth:`links`.
        """
        members_df = self.index.members
        member_counts_df = materialize_to_parquet(
            members_df.filter(col("size") > 0).groupBy("set_id").count()
        )
        symmetric_edges_df = self.links().selectExpr(
            "stack(2, a, b, b, a) AS (own, set_id)"
        )
        neighbour_counts_df = symmetric_edges_df.join(
            member_counts_df, "set_id"
        ).selectExpr("own AS set_id", "count")
        totals_df = materialize_to_parquet(
            neighbour_counts_df.unionByName(member_counts_df)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        joined_df = members_df.join(totals_df, "set_id", "left")
        return joined_df.select(
            "row_key.doc_id", zeroifnull("n_links").alias("n_links")
        )

    def _star_pairs(self) -> DataFrame:
        """Pair each set with each prefix shingle's hub, the set where that shingle comes earliest."""
        sets_df = self.index.sets.withColumn("label", col("group_id"))
        postings_df = _build_prefix_postings(sets_df)
        centrality = struct(col("reach") / col("size"), "leader", "size", "reach")
        hubs_df = materialize_to_parquet(
            postings_df.groupBy("shingle").agg(F.max(centrality).alias("hub"))
        )
        group_hubs_df = (
            postings_df.join(hubs_df, "shingle")
            .filter(
                self._suffices(
                    least("reach", "hub.reach"), col("size") + col("hub.size")
                )
            )
            .select("cell.group_id", col("hub.leader").alias("b"))
            .distinct()
        )
        pairs_df = sets_df.select("group_id", col("set_id").alias("a")).join(
            group_hubs_df, "group_id"
        )
        ordered_pairs_df = pairs_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        return ordered_pairs_df.filter("a < b").distinct()

    def _group_pairs(self, sets_df: DataFrame) -> DataFrame:
        """Return the cell pairs with different labels that pass the prefix and positional filters.

        A cell is the subset of a group that shares one ``label``. For each shingle, only postings
        outside its most common label form the probe side of the join, and they are replicated to
        every slice of the posting list.
        """
        postings_df = _build_prefix_postings(sets_df)
        multi_label_shingles_df = materialize_to_parquet(
            postings_df.groupBy("shingle", "cell.label")
            .count()
            .groupBy("shingle")
            .agg(
                max_by("label", "count").alias("common"),
                ceil(F.sum("count") / POSTINGS_PER_SLICE).alias("slices"),
                count("*").alias("labels"),
            )
            .filter(col("labels") > 1)
        )
        postings_df = materialize_to_parquet(
            postings_df.join(multi_label_shingles_df, "shingle")
        )
        all_slices = explode(sequence(lit(0), col("slices") - 1))
        probe_df = postings_df.filter("cell.label != common").withColumn(
            "slice", all_slices
        )
        salted_df = postings_df.withColumn("slice", pmod(xxhash64("cell"), "slices"))

        is_ordered = expr("b.cell.label = b.common OR a.cell.label < b.cell.label")
        # Only a pair's first common shingle bounds its overlap; later ones yield duplicate pairs.
        may_be_first_match = coalesce(col("a.previous") != col("b.previous"), lit(True))
        may_meet_threshold = self._suffices(
            least("a.reach", "b.reach"), col("a.size") + col("b.size")
        )
        return (
            probe_df.alias("a")
            .join(salted_df.alias("b"), ["shingle", "slice"])
            .filter(is_ordered & may_be_first_match & may_meet_threshold)
            .selectExpr(
                "least(a.cell, b.cell) AS cell_a", "greatest(a.cell, b.cell) AS cell_b"
            )
            .distinct()
        )

    def _verify(self, pairs_df: DataFrame) -> DataFrame:
        """Keep the candidate pairs ``a``, ``b`` that meet the threshold and add ``similarity``."""
        joined_df = pairs_df
        for side in "ab":
            set_struct = struct("size", "shared").alias(f"set_{side}")
            joined_df = joined_df.join(
                self.index.sets.select(col("set_id").alias(side), set_struct), side
            )
        overlap = size(array_intersect("set_a.shared", "set_b.shared"))
        total_size = col("set_a.size") + col("set_b.size")
        similarity = (overlap / (total_size - overlap)).alias("similarity")
        return joined_df.filter(self._suffices(overlap, total_size)).select(
            *pairs_df.columns, similarity
        )

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return overlap.cast("long") * (100 + self.percent) >= total_size * self.percent


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Documents without words are all retained.
    """
    duplicates_df = (
        JaccardJoin.of(docs_df, width, percent).components().filter(~col("is_first"))
    )
    return distinct_without_rows(docs_df, distinct_row_keys(duplicates_df))


def _cell_key() -> Column:
    return struct("group_id", "label")


def _build_prefix_postings(sets_df: DataFrame) -> DataFrame:
    """Return one row per cell and prefix shingle; ``reach`` counts the shingles from that one on."""
    position = col("position")
    return (
        sets_df.groupBy(_cell_key().alias("cell"))
        .agg(
            F.min("set_id").alias("leader"),
            *(first(name).alias(name) for name in ("size", "reach", "prefix")),
        )
        .select("*", posexplode("prefix").alias("position", "shingle"))
        .select(
            "shingle",
            "cell",
            "leader",
            "size",
            (col("reach") - position).alias("reach"),
            get("prefix", position - 1).alias("previous"),
        )
    )


def _expand_cell_pairs(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Expand cell pairs into pairs of their member sets, ``a`` and ``b``."""
    for side in "ab":
        members_df = sets_df.select(
            _cell_key().alias(f"cell_{side}"), col("set_id").alias(side)
        )
        pairs_df = pairs_df.join(members_df, f"cell_{side}")
    return pairs_df.select(
        "a", "b", *(col(f"cell_{s}.label").alias(f"label_{s}") for s in "ab")
    )


def _update_component_labels(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = rows.join(roots_df.withColumnRenamed("node", "label"), "label", "left")
    return joined_df.withColumn("label", coalesce("root", "label")).drop("root")
