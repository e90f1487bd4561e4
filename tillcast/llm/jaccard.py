"""Near-duplicate detection using an exact Jaccard self-join on word shingles, indexed by signature trees.

A single tree over the whole corpus would prune nothing, because its upper-level bitmaps would be all ones. The shingle
sets are therefore partitioned into small cells, such that any two similar sets are co-located in the cell of their
rarest shared run of shingles. Each cell is then self-joined by a dual-tree traversal of its own tree. To handle skew,
the sets that share a frequent run are split into slices, which are compared pairwise. Nothing is sampled or capped;
shingles are identified by 64-bit fingerprints.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillcast.llm.components import connected_components, spanning_forest_edges
from tillcast.llm.exchange import (
    checkpoint_and_free_shuffles,
    get_shuffle_partitions,
    exclude_documents,
)
from tillcast.llm.shingles import build_shingle_sets
from tillcast.llm.signature_tree import build_shingle_bitmaps, find_similar_leaves
from tillcast.options import validate_int_range

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
# Sets per slice. A large set counts once per ``SHINGLES_PER_ASSIGNMENT`` shingles, which bounds a cell's bitmap size.
ASSIGNMENTS_PER_SLICE = 512
SHINGLES_PER_ASSIGNMENT = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_seats: int = ASSIGNMENTS_PER_SLICE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) for each row.

    Text is tokenized on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds its distinct n-grams
    of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents match when the
    Jaccard similarity of their sets is at least ``similarity``. ``slice_seats`` controls task size and does not affect
    the result.

    The first pass compares each set only within its most likely candidate bucket, which connects most of each group at
    a cost linear in the group's size. The second pass runs every comparison that could still merge two groups.

    Text that is null or has no words yields an empty set and matches nothing. Rows with a null id are dropped. Rows
    that share an id each report their own set size and belong to the same component. Empty input gives empty output.
    """
    threshold = _to_exact_threshold(similarity)
    shingle_sets, distinct_sets, probes = _prepare_join_inputs(
        docs, shingle_words, threshold, slice_seats
    )
    duplicate_edges = _map_to_representatives(shingle_sets, distinct_sets).toDF(
        "high", "low"
    )
    first_pass_edges = _join_cells(
        checkpoint_and_free_shuffles(_assign_likeliest_tiles(probes, slice_seats)),
        distinct_sets,
        threshold,
        slice_seats,
        True,
    )
    roots = connected_components(duplicate_edges.unionByName(first_pass_edges))

    probes_with_roots = probes.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    assignments = checkpoint_and_free_shuffles(
        _assign_all_tiles(
            probes_with_roots.withColumn("label", coalesce("root", "doc_id")),
            slice_seats,
        )
    )
    if not assignments.isEmpty():
        roots = connected_components(
            roots.unionByName(
                _join_cells(assignments, distinct_sets, threshold, slice_seats, True)
            )
        )
    docs_with_roots = shingle_sets.select("doc_id", "n_shingles").join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    )
    return docs_with_roots.select(
        "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
    slice_seats: int = ASSIGNMENTS_PER_SLICE,
) -> tuple[DataFrame, DataFrame]:
    """Return all matches behind :func:`find_near_duplicate_groups` as representative pairs and a membership mapping.

    Documents with identical shingle sets are represented by their smallest id. The pairs have columns ``high``, ``low``
    and ``jaccard``. The mapping has ``doc_id`` and ``representative_id`` for each document represented by another one.
    The number of pairs is quadratic in the size of a near-duplicate group, so prefer the groups unless you need the
    pairs themselves.
    """
    threshold = _to_exact_threshold(similarity)
    shingle_sets, distinct_sets, probes = _prepare_join_inputs(
        docs, shingle_words, threshold, slice_seats
    )
    assignments = checkpoint_and_free_shuffles(
        _assign_all_tiles(probes.withColumn("label", col("doc_id")), slice_seats)
    )
    pairs = _join_cells(
        assignments, distinct_sets, threshold, slice_seats, spanning=False
    )
    return pairs.groupBy("high", "low").agg(
        F.max("jaccard").alias("jaccard")
    ), _map_to_representatives(shingle_sets, distinct_sets)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group and all of its columns.

    If several rows share that id, keep one whose text sorts last. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity)
    id_counts = checkpoint_and_free_shuffles(
        groups.groupBy("doc_id", "component_id").count()
    )
    is_root = col("doc_id") == col("component_id")
    is_duplicate_id = col("count") > 1
    unique_docs = exclude_documents(docs, id_counts.filter(~is_root | is_duplicate_id))
    duplicate_ids = id_counts.filter(is_root & is_duplicate_id).select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        duplicate_ids, "doc_id"
    )
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id")
        .agg(max_by("row", struct("text")).alias("row"))
        .select("row.*")
    )


def _to_exact_threshold(similarity: float) -> Fraction:
    """Convert the similarity to a fraction, so that pairs exactly at the threshold match."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"similarity must be above 0 and at most 1, not {similarity!r}"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def _prepare_join_inputs(
    docs: DataFrame, shingle_words: int, threshold: Fraction, slice_seats: int
) -> tuple[DataFrame, ...]:
    """Return each row's shingle set, the distinct sets that may have a match, and their probes.

    A probe pairs a set with a ``run`` that serves as its blocking key. ``seats`` is the set's weight in assignments,
    and ``crowd`` and ``crowd_seats`` are the number and total weight of the sets in that run's bucket.
    """
    validate_int_range("slice_seats", slice_seats)
    shingle_sets = checkpoint_and_free_shuffles(
        build_shingle_sets(
            docs, validate_int_range("shingle_words", shingle_words), threshold
        )
    )
    set_columns = (
        first(name).alias(name) for name in ("n_shingles", "runs", "lengths", "ahead")
    )
    distinct_sets = checkpoint_and_free_shuffles(
        _with_dedup_keys(shingle_sets)
        .groupBy("rarest", "digest")
        .agg(F.min("doc_id").alias("doc_id"), *set_columns)
    )

    prefix = arrays_zip(F.slice("runs", 1, size("ahead")).alias("run"), "ahead")
    weight = F.ceil(col("n_shingles") / SHINGLES_PER_ASSIGNMENT).alias("seats")
    probes = distinct_sets.select("doc_id", "n_shingles", weight, inline(prefix))
    bucket_stats = probes.groupBy("run").agg(
        count("*").alias("crowd"),
        F.sum("seats").alias("crowd_seats"),
        F.min("n_shingles").alias("smallest"),
    )
    # Positional filter: if this is the first run two sets share, their overlap is at most the number of shingles
    # remaining in either set (``ahead``).
    min_union_size = col("n_shingles") + col("smallest") - col("ahead")
    can_match = (
        col("ahead") * threshold.denominator >= min_union_size * threshold.numerator
    )
    probes = probes.join(
        checkpoint_and_free_shuffles(bucket_stats.filter(col("crowd") > 1)), "run"
    ).filter(can_match)
    return (
        shingle_sets,
        distinct_sets,
        checkpoint_and_free_shuffles(
            probes.select("doc_id", "run", "seats", "crowd", "crowd_seats")
        ),
    )


def _with_dedup_keys(shingle_sets: DataFrame) -> DataFrame:
    """Filter to the sets that may have a match and add the deduplication keys ``rarest`` and ``digest``."""
    has_unique_shingles = get("ahead", 0) < col("n_shingles")
    digest = xxhash64("runs", "n_shingles", when(has_unique_shingles, col("doc_id")))
    return shingle_sets.filter(size("ahead") > 0).withColumns(
        {"rarest": get("runs", 0), "digest": digest}
    )


def _map_to_representatives(
    shingle_sets: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    representatives = distinct_sets.select(
        "rarest", "digest", col("doc_id").alias("representative_id")
    )
    members = (
        _with_dedup_keys(shingle_sets)
        .join(representatives, ["rarest", "digest"])
        .select("doc_id", "representative_id")
    )
    return members.filter(col("doc_id") != col("representative_id"))


def _num_slices(num_sets: Column, total_weight: Column, slice_seats: int) -> Column:
    return least(num_sets, F.ceil(total_weight / slice_seats))


def _assign_likeliest_tiles(probes: DataFrame, slice_seats: int) -> DataFrame:
    """Assign each set to its largest bucket, hashing it into slices with two salts so that the slices overlap."""
    largest_buckets = probes.groupBy("doc_id").agg(
        F.max(struct("crowd", "run", "crowd_seats", "seats")).alias("best")
    )
    num_slices = _num_slices(col("best.crowd"), col("best.crowd_seats"), slice_seats)
    tiles = array_distinct(
        array(*(pmod(xxhash64("doc_id", lit(salt)), num_slices) for salt in (0, 1)))
    )
    label = col("doc_id").alias("label")
    bucket_key = col("best.run").alias("venue")
    return largest_buckets.select(
        "doc_id", label, bucket_key, "best.seats", explode(tiles).alias("tile")
    )


def _assign_all_tiles(probes: DataFrame, slice_seats: int) -> DataFrame:
    """Assign sets to tiles so that any two with a common run and different labels share a tile.

    Sets with a run's most common label (``core``) are compared only with the other sets, not with each other. Runs with
    the same core label and the same sample non-core label (``outsider``) contain mostly the same sets, so they are
    merged into one bucket (``venue``), in which each set appears once.
    """
    label_weights = probes.groupBy("run", "label").agg(F.sum("seats").alias("seats"))
    core_label = F.max(struct("seats", "label"))["label"]
    min_label = F.min("label")
    max_label = F.max("label")
    non_core_label = when(min_label == core_label, max_label).otherwise(min_label)
    multi_label_runs = (
        label_weights.groupBy("run")
        .agg(core_label.alias("core"), non_core_label.alias("outsider"))
        .filter("core != outsider")
    )
    bucket_key = xxhash64("core", "outsider").alias("venue")
    is_core = col("label") == col("core")
    bucket_members = checkpoint_and_free_shuffles(
        probes.join(checkpoint_and_free_shuffles(multi_label_runs), "run")
        .select(bucket_key, "core", "doc_id", "label", "seats")
        .distinct()
    )

    def count_slices(condition: Column) -> Column:
        return _num_slices(
            count_if(condition), F.sum(when(condition, col("seats"))), slice_seats
        )

    slice_counts = bucket_members.groupBy("venue").agg(
        count_slices(is_core).alias("inner"), count_slices(~is_core).alias("outer")
    )
    num_core_slices = col("inner")
    num_other_slices = col("outer")
    doc_hash = xxhash64("doc_id")
    slice_id = when(
        is_core, num_other_slices + pmod(doc_hash, num_core_slices)
    ).otherwise(pmod(doc_hash, num_other_slices))
    partner_slices = sequence(
        lit(0),
        when(is_core, num_other_slices).otherwise(num_other_slices + num_core_slices)
        - 1,
    )
    replicated = bucket_members.join(
        checkpoint_and_free_shuffles(slice_counts), "venue"
    ).withColumn("partner", explode(partner_slices))
    tile = least(slice_id, "partner") * (num_other_slices + num_core_slices) + greatest(
        slice_id, "partner"
    )
    return replicated.select("doc_id", "label", "venue", "seats", tile.alias("tile"))


def _join_cells(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    slice_seats: int,
    spanning: bool,
) -> DataFrame:
    """Hash-partition the tiles into cells and self-join each cell.

    With ``spanning``, return only a spanning forest of each cell's matches, which connects the same labels.
    """

    def self_join_cell(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("venue", "label", "n_shingles")]
        )
        sizes = table["n_shingles"].to_numpy()
        labels = table["label"].to_numpy()
        row_indices = pc.list_parent_indices(table["runs"]).to_numpy()
        runs, lengths = (
            pc.list_flatten(table[name]).to_numpy() for name in ("runs", "lengths")
        )
        left, right, overlap = find_similar_leaves(
            build_shingle_bitmaps(len(table), row_indices, runs, lengths),
            sizes,
            labels,
            threshold,
        )
        if spanning:
            return pa.table(
                list(spanning_forest_edges(labels[left], labels[right])),
                ["high", "low"],
            )
        low, high = np.sort([labels[left], labels[right]], axis=0)
        return pa.table(
            {
                "high": high,
                "low": low,
                "jaccard": overlap / (sizes[left] + sizes[right] - overlap),
            }
        )

    num_cells = ceil(
        2 * (assignments.agg(F.sum("seats")).first()[0] or 1) / slice_seats
    )
    cell_id = pmod(xxhash64("venue", "tile"), lit(num_cells)).alias("cell")
    cell_members = (
        assignments.repartition("doc_id")
        .groupBy("doc_id", "label", cell_id)
        .agg(F.min("venue").alias("venue"))
    )
    cell_sets = cell_members.join(
        shingle_sets.select("doc_id", "n_shingles", "runs", "lengths").hint("merge"),
        "doc_id",
    )
    grouped = cell_sets.repartition(
        min(num_cells, get_shuffle_partitions(assignments)), "cell"
    ).groupBy("cell")
    return grouped.applyInArrow(
        self_join_cell,
        "high long, low long" if spanning else "high long, low long, jaccard double",
    )
