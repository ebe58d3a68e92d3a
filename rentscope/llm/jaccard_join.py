"""Exact Jaccard self-join of documents on word shingles, using a size-aware heavy-light join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018). With
each set's shingles sorted by ascending frequency, two similar sets share at least two prefix
shingles. *Light* sets, up to a size boundary, enumerate the two-shingle subsets of their prefix
and join on those. *Heavy* sets scan the inverted lists of their prefix shingles for sets that
match at least twice. The boundary is chosen to minimize the estimated cost. Every candidate pair
is then verified against the full sets.

No limits are applied, and no unbounded data is collected or broadcast. Exact duplicates are
collapsed into one set up front. Shingles are compared by 64-bit hash.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.columns import text_digest, text_of
from rentscope.llm.components import connected_components
from rentscope.llm.shingles import shingle_set
from rentscope.llm.tables import CheckpointFn, checkpoint_workspace
from rentscope.llm.workers import use_small_batches
from rentscope.operators.joins import lookup_join
from rentscope.operators.versions import top_per_key
from rentscope.runtime import materialize

# Multiplier applied to the number of leaders after each pass over long inverted lists.
_LEADER_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class SimilarityParams:
    """Two documents match if their sets of ``width``-word shingles reach Jaccard ``threshold``.

    ``boundary`` overrides the maximum size of a light set, which is otherwise chosen by estimated
    cost. It does not affect the result.
    """

    width: int = 5
    threshold: float = 0.75
    boundary: int | None = None

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 < self.threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0.5 and at most 1"
            )
        if self.boundary is not None and self.boundary < 1:
            raise ValueError(
                "a set of one shingle is always light, so boundary must be at least 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, count: Column, total: Column) -> Column:
        """Return whether ``count / total`` is at least the threshold."""
        return count * self.ratio.denominator >= total * self.ratio.numerator

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap, and thus minimum size, of a match for a set of this size."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return F.call_function("div", size * numerator - 1, F.lit(denominator)) + 1

    def links(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets of these sizes match if they share ``overlap`` shingles."""
        return self.reached(overlap, size + other_size - overlap)


def _document_sort_key() -> Column:
    """Build a key that sorts documents by ascending id, nulls last, and then by text digest."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")


def _find_candidate_texts(
    profiles: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the distinct texts that may match another, each with its ``first`` document.

    A shingle unique to one text cannot contribute to any overlap. Profiles hold a deterministic
    sample of shingles, which gives a lower bound on each text's unique shingles. That bound is
    enough to prune most texts, with no false negatives.
    """
    shingle_owners = (
        profiles.select(
            F.xxhash64("digest").alias("owner"), F.explode("shingles").alias("shingle")
        )
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
    )
    unique_counts = (
        shingle_owners.filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    return (
        profiles.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min(_document_sort_key()).alias("first"))
        .join(unique_counts, F.xxhash64("digest") == F.col("owner"), "left")
        .filter(
            similarity.reached(F.expr("size - coalesce(private, 0)"), F.col("size"))
        )
        .select("digest", "first")
    )


def _build_shingle_sets(
    texts: DataFrame, candidate_texts: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return one row per candidate text, with a generated id and its full shingle set."""
    distinct_texts = (
        texts.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(candidate_texts, "digest")
    )
    shingled = distinct_texts.withColumn(
        "set", shingle_set(F.col("text"), similarity.width)
    )
    return shingled.select(
        F.monotonically_increasing_id().alias("id"), "digest", "first", "set.*"
    )


def _build_prefixes(sets: DataFrame, similarity: SimilarityParams) -> DataFrame:
    """Return each set's prefix: shingles that can be among the two rarest shared with a match.

    ``reach`` is an upper bound on the overlap with another set if this shingle is the second
    rarest they share. It counts one rarer shingle, this one, and all more frequent ones.
    """
    postings = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    frequency_window = Window.partitionBy("id").orderBy(F.desc("frequency"), "shingle")
    return (
        lookup_join(postings, shared_shingles, ["shingle"])
        .withColumn("reach", F.row_number().over(frequency_window).cast("long") + 1)
        .filter(similarity.reached(F.col("reach"), F.col("size")))
    )


def choose_size_boundary(prefixes: DataFrame, similarity: SimilarityParams) -> int:
    """Return the set size up to which subset enumeration touches fewer rows than list scans.

    A heavy set scans the inverted list of each prefix shingle. A light set pairs each prefix
    shingle with every more frequent one, and a pair's frequency is at most its rarer shingle's.
    """
    n_more_frequent = F.col("reach") - F.greatest(
        similarity.least_overlap(F.col("size")), F.lit(2)
    )
    light_cost = F.sum(F.col("frequency").cast("double") * n_more_frequent)
    heavy_cost = F.sum("frequency")
    # Four size classes per power of two limit the collected result to 256 rows.
    size_classes = prefixes.groupBy(F.floor(4 * F.log2("size"))).agg(
        F.max("size"), light_cost - heavy_cost
    )
    rows = sorted(
        (size, cost_delta) for _, size, cost_delta in size_classes.collect() if size > 1
    )
    costs = accumulate((cost_delta for _, cost_delta in rows), initial=0.0)
    return min(zip(costs, [1, *(size for size, _ in rows)]))[1]


def _build_signatures(
    prefixes: DataFrame, boundary: int, similarity: SimilarityParams
) -> DataFrame:
    """Build the join keys: two-shingle subsets with ``weight`` 2 and single shingles with weight 1.

    The inverted lists also include light sets large enough to match a heavy set, but only heavy
    sets ``probe`` them. A single-shingle set pairs that shingle with itself.

    Each list is partitioned by size class, so sets of very different sizes are never compared. A
    set probes the classes from that of its smallest possible match up to its own. It is ``indexed``
    in its own class, where ``reach`` allows the larger overlap required of a pair's smaller set.
    """
    subsets = (
        prefixes.filter(F.col("size") <= boundary)
        .groupBy("id", "size")
        .agg(F.collect_list(F.struct("shingle", "reach")).alias("prefix"))
        .select("id", "size", "prefix", F.inline("prefix"))
        .withColumn(
            "rarer", F.expr("explode(filter(prefix, p -> p.reach > reach OR size = 1))")
        )
        .select(
            F.xxhash64("rarer.shingle", "shingle").alias("signature"),
            "id",
            "size",
            "reach",
        )
        .withColumns({"weight": F.lit(2), "probe": F.lit(True)})
    )
    postings = (
        prefixes.filter(
            similarity.reached(F.col("size"), F.lit(boundary + 1).cast("long"))
        )
        .select(F.col("shingle").alias("signature"), "id", "size", "reach")
        .withColumns({"weight": F.lit(1), "probe": F.col("size") > boundary})
    )
    size = F.col("size")
    min_class, own_class = (
        F.floor(2 * F.log2(n)) for n in (similarity.least_overlap(size), size)
    )
    is_indexed = (F.col("size_class") == own_class) & similarity.links(
        F.col("reach"), size, size
    )
    return (
        subsets.unionByName(postings)
        .withColumn("size_class", F.explode(F.sequence(min_class, own_class)))
        .withColumns(
            {"signature": F.xxhash64("signature", "size_class"), "indexed": is_indexed}
        )
        .filter("probe OR indexed")
        .drop("size_class")
    )


def _passes_overlap_bounds(similarity: SimilarityParams) -> Column:
    """Return whether a set can still match ``other``, given their sizes and overlap bounds."""
    max_overlap = F.least("reach", "other.reach", "size", "other.size")
    return similarity.links(max_overlap, F.col("size"), F.col("other.size"))


def _alias_as_other(signatures: DataFrame) -> DataFrame:
    return signatures.selectExpr(
        "signature", "group AS other_group", "struct(size, id, reach) AS other"
    )


def _filter_candidate_pairs(
    collisions: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the pairs of sets that share a subset or two shingles and pass the overlap bounds."""
    return (
        collisions.filter(_passes_overlap_bounds(similarity))
        .groupBy("id", F.col("other.id").alias("other_id"), "group", "other_group")
        .agg(F.sum("weight").alias("met"))
        .filter("met >= 2")
    )


def _find_cross_group_candidates(
    grouped_signatures: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return all candidate pairs with different ``group`` values, with the larger set first.

    Each probe joins to the other groups that have its signature before joining to their members.
    This avoids generating pairs within a group, regardless of its size.
    """
    index = _alias_as_other(grouped_signatures.filter("indexed"))
    best_case = F.struct(
        F.min("other.size").alias("size"), F.max("other.reach").alias("reach")
    )
    group_bounds = index.groupBy("signature", "other_group").agg(
        best_case.alias("best")
    )
    can_match = similarity.links(
        F.least("reach", "best.reach"), F.col("size"), F.col("best.size")
    )
    collisions = (
        grouped_signatures.filter("probe")
        .join(group_bounds, "signature")
        .filter(F.expr("group <> other_group AND best.size <= size") & can_match)
        .join(index, ["signature", "other_group"])
        .filter("(other.size, other.id) < (size, id)")
    )
    return _filter_candidate_pairs(collisions, similarity)


def _find_cross_group_signatures(grouped_signatures: DataFrame) -> DataFrame:
    """Keep signatures that collide across groups, adding mean collisions per row as ``meetings``."""
    group_counts = grouped_signatures.groupBy("signature", "group").agg(
        F.count("*").alias("held"),
        F.count_if("probe").cast("double").alias("probes"),
        F.count_if("indexed").alias("entries"),
    )
    signature_stats = group_counts.groupBy("signature").agg(
        F.expr(
            "(sum(probes) * sum(entries) - sum(probes * entries)) / sum(held) AS meetings"
        ),
        F.expr("count(*) > 1 AND sum(probes) > 0 AND sum(entries) > 0 AS contested"),
    )
    return lookup_join(
        grouped_signatures,
        signature_stats.filter("contested").drop("contested"),
        ["signature"],
    )


def _find_leader_candidates(
    grouped_signatures: DataFrame, similarity: SimilarityParams, n_leaders: int
) -> DataFrame:
    """Pair each set with up to ``n_leaders`` of its signatures' most representative sets."""
    leader_order = [F.desc(F.col("reach") / F.col("size")), "id"]
    leaders = _alias_as_other(
        top_per_key(grouped_signatures, ["signature"], leader_order, n_leaders, "rank")
    )
    collisions = lookup_join(grouped_signatures, leaders, ["signature"]).filter(
        "group <> other_group"
    )
    candidate_order = [F.desc("met"), "other_id"]
    return top_per_key(
        _filter_candidate_pairs(collisions, similarity),
        ["id"],
        candidate_order,
        n_leaders,
        "rank",
    )


def _verified(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the pairs that meet the threshold, with their ``overlap`` and both sets' columns."""
    other_sets = sets.toDF(*(f"other_{name}" for name in sets.columns))
    return (
        candidates.join(sets, "id")
        .join(other_sets, "other_id")
        .withColumn(
            "overlap",
            F.size(F.array_intersect("shingles", "other_shingles")).cast("long"),
        )
        .filter(similarity.links(F.col("overlap"), F.col("size"), F.col("other_size")))
    )


def _build_index(
    documents: DataFrame, similarity: SimilarityParams, checkpoint: CheckpointFn
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the document profiles, the shingle sets of candidate texts, and their signatures."""
    use_small_batches(documents.sparkSession)
    texts = documents.select("doc_id", text_of("text").alias("text"))
    texts = texts.withColumn("digest", text_digest(F.col("text")))
    # The sampled fraction is a third larger than the fraction that can be unique to a matching set.
    sample_modulus = int(Fraction(3, 4) / max(1 - similarity.ratio, Fraction(1, 10)))
    profiled = texts.withColumn(
        "set", shingle_set(F.col("text"), similarity.width, sample_modulus)
    )
    profiles = checkpoint(profiled.select("doc_id", "digest", "set.*"))
    candidate_texts = checkpoint(_find_candidate_texts(profiles, similarity))
    sets = checkpoint(_build_shingle_sets(texts, candidate_texts, similarity))
    prefixes = checkpoint(_build_prefixes(sets, similarity))
    boundary = similarity.boundary or choose_size_boundary(prefixes, similarity)
    return profiles, sets, _build_signatures(prefixes, boundary, similarity)


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``group``: the smallest set id known to be in the same component as set ``id``."""
    joined = lookup_join(rows, components.toDF("id", "group"), ["id"], "left")
    return joined.withColumn("group", F.coalesce("group", "id"))


def _cluster_sets(
    sets: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityParams,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Compute the connected components of the sets, skipping pairs already in the same group.

    As long as scanning all inverted lists would cost more, each set is verified against only a few
    leaders, which connects near-duplicates in a roughly linear number of comparisons. The final
    pass verifies all remaining cross-group candidates, so no connection is missed. Each pass
    processes only the signatures and sets that still collide across groups.
    """
    grouped_signatures = signatures.withColumn("group", F.col("id"))
    n_signatures = signatures.count()
    components = grouped_signatures.select("id", "group").limit(0)
    n_leaders = 1
    while True:
        cross_group_signatures = checkpoint(
            _find_cross_group_signatures(grouped_signatures)
        )
        sets = checkpoint(
            sets.join(cross_group_signatures.select("id").distinct(), "id", "left_semi")
        )
        n_collisions = cross_group_signatures.agg(F.sum("meetings")).first()[0] or 0
        is_final_pass = n_collisions <= n_leaders * n_signatures
        if is_final_pass:
            candidates = _find_cross_group_candidates(
                cross_group_signatures, similarity
            )
        else:
            candidates = _find_leader_candidates(
                cross_group_signatures, similarity, n_leaders
            )
        edges = _verified(candidates, sets, similarity).select("group", "other_group")
        components = connected_components(components.union(edges), checkpoint)
        if is_final_pass:
            return components
        grouped_signatures = _with_group(
            cross_group_signatures.select(signatures.columns), components
        )
        n_leaders *= _LEADER_GROWTH_FACTOR


def jaccard_links(
    documents: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return all matching pairs of distinct texts: ``doc_id, other_doc_id, n_shared, n_union``.

    Each text is identified by its smallest ``doc_id``, or by null if none of its rows has an id.
    ``doc_id`` is the lower id of the pair. Null texts and texts without words never match. Every
    pair of near-duplicates is returned, so use ``jaccard_groups`` to cluster them without
    enumerating the pairs.
    """
    with checkpoint_workspace(documents.sparkSession) as checkpoint:
        _, sets, signatures = _build_index(documents, similarity, checkpoint)
        candidates = _find_cross_group_candidates(
            signatures.withColumn("group", F.col("id")), similarity
        )
        links = _verified(candidates, sets, similarity).select(
            F.least("first", "other_first")["doc_id"].alias("doc_id"),
            F.greatest("first", "other_first")["doc_id"].alias("other_doc_id"),
            F.col("overlap").alias("n_shared"),
            F.expr("size + other_size - overlap").alias("n_union"),
        )
        return materialize(links)


def jaccard_groups(
    documents: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Cluster documents, returning ``doc_id, n_shingles, component_id, is_first, digest`` per row.

    ``component_id`` is the smallest id in the document's connected component, including its own,
    and ``is_first`` flags the document with that id.

    A null text or a text without words has no shingles and forms a singleton group. Duplicate rows
    and rows that share an id are each assigned by their own text. Rows with a null id match
    normally, and ``component_id`` is null if no row in the group has an id. Texts are never
    truncated. Other columns are ignored, and empty input produces empty output.
    """
    with checkpoint_workspace(documents.sparkSession) as checkpoint:
        profiles, sets, signatures = _build_index(documents, similarity, checkpoint)
        components = _cluster_sets(sets, signatures, similarity, checkpoint)
        members = _with_group(sets.select("id", "digest", "first"), components)
        group_representatives = members.groupBy("group").agg(
            F.min("first").alias("first")
        )
        representatives = (
            lookup_join(members.drop("first"), group_representatives, ["group"])
            .select("digest", "first")
            .union(profiles.select("digest", _document_sort_key()))
            .groupBy("digest")
            .agg(F.min("first").alias("first"))
        )
        representative_key = F.when(F.col("size") > 0, F.col("first")).otherwise(
            _document_sort_key()
        )
        groups = lookup_join(profiles, representatives, ["digest"]).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            (representative_key == _document_sort_key()).alias("is_first"),
            "digest",
        )
        return materialize(groups)


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_groups`` group, preserving all columns.

    Keeps the row with the smallest ``doc_id``. Ties on both id and text are broken arbitrarily.
    """
    representatives = jaccard_groups(documents, similarity).filter("is_first")
    join_key = F.struct("doc_id", text_digest(text_of("text")).alias("digest"))
    return (
        documents.select(join_key.alias("key"), F.struct("*").alias("row"))
        .dropDuplicates(["key"])
        .join(
            representatives.select(F.struct("doc_id", "digest").alias("key")),
            "key",
            "left_semi",
        )
        .select("row.*")
    )
