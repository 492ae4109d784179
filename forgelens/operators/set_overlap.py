"""Exact set similarity joins that avoid all-pairs comparison and never collect a set.

Sets are given as distinct (``owner``, ``item``) rows. Each join returns every pair once, as
``owner_a`` < ``owner_b`` with ``size_a``, ``size_b`` and the number of ``shared`` items.

When a pair must share several items, prefix filtering excludes each set's most frequent items from
candidate generation: sets that share n items also share one outside the n - 1 most frequent of either.
An item that appears in a third of all sets therefore generates no candidates (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.operators.joins import join_skewed
from forgelens.operators.ranking import number_rows
from forgelens.session import get_parallelism
from forgelens.sources.scratch import materialize

_SETS_PER_TILE = 256
_FLOAT_TOLERANCE = 1e-9


def jaccard() -> Column:
    """Return a pair's Jaccard similarity: intersection size divided by union size."""
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def pairs_sharing_any(members: DataFrame) -> DataFrame:
    """Return pairs of sets that share at least one item. Every candidate pair is part of the result."""
    members = materialize(members, "members")
    postings = _collapse_equivalent_items(members.withColumn("leads", F.lit(True)))
    candidates = _generate_candidate_pairs(
        join_skewed(postings, _compute_set_sizes(members), ["owner"])
    )
    return _canonicalize_pairs(
        candidates.groupBy("smaller", "larger").agg(F.sum("weight").alias("shared"))
    )


def find_overlapping_pairs(members: DataFrame, min_overlap: int) -> DataFrame:
    """Return pairs of sets that share at least ``min_overlap`` items."""
    return _count_overlaps(members, F.lit(min_overlap), F.lit(min_overlap), 0).filter(
        F.col("shared") >= min_overlap
    )


def find_similar_pairs(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return pairs of sets with at least ``min_size`` items each and :func:`jaccard` similarity >= ``threshold``."""
    size = F.when(F.col("size") >= min_size, F.col("size"))
    min_overlap = F.ceil(size * threshold - _FLOAT_TOLERANCE)
    min_overlap_larger = F.ceil(
        size * 2 * threshold / (1 + threshold) - _FLOAT_TOLERANCE
    )
    return _count_overlaps(members, min_overlap, min_overlap_larger, threshold).filter(
        jaccard() >= threshold
    )


def _count_overlaps(
    members: DataFrame,
    min_overlap: Column,
    min_overlap_larger: Column,
    min_size_ratio: float,
) -> DataFrame:
    """Count the shared items of every candidate pair that passes the prefix and size filters.

    A set of a given ``size`` must share ``min_overlap`` items to match any other set, and
    ``min_overlap_larger`` items to match one that is at least as large.
    """
    members = materialize(members, "members")
    item_counts = (
        members.groupBy("item")
        .agg(F.count("*").alias("owners"))
        .filter(F.col("owners") > 1)
    )
    ranked = number_rows(
        join_skewed(members, item_counts, ["item"]),
        ["owner"],
        [F.desc("owners"), "item"],
        "rarity",
    )
    prefixes = (
        join_skewed(ranked, _compute_set_sizes(members), ["owner"])
        .filter(F.col("rarity") >= min_overlap)
        .select(
            "owner",
            "size",
            "item",
            (F.col("rarity") >= min_overlap_larger).alias("leads"),
        )
    )
    candidates = (
        _generate_candidate_pairs(
            _collapse_equivalent_items(materialize(prefixes, "searched"))
        )
        .filter(
            F.col("smaller.size")
            >= F.col("larger.size") * min_size_ratio - _FLOAT_TOLERANCE
        )
        .select("smaller", "larger")
        .distinct()
    )
    # Probe the larger set with the smaller set's items to avoid replicating a huge set for every candidate.
    probes = join_skewed(
        candidates.withColumn("owner", F.col("smaller.owner")), members, ["owner"]
    )
    matches = probes.withColumn("owner", F.col("larger.owner"))
    matches = join_skewed(matches, members, ["owner", "item"], "left_semi")
    return _canonicalize_pairs(
        matches.groupBy("smaller", "larger").agg(F.count("*").alias("shared"))
    )


def _compute_set_sizes(members: DataFrame) -> DataFrame:
    return members.groupBy("owner").agg(F.count("*").alias("size"))


def _collapse_equivalent_items(postings: DataFrame) -> DataFrame:
    """Deduplicate items with identical owners, keeping one representative with the item count as ``weight``.

    Two mirrors sharing a million commits are then paired only once. Owner sets are compared by a 128-bit digest.
    """
    digests = [
        F.bit_xor(F.xxhash64(F.lit(seed), "owner", "leads")).alias(f"digest_{seed}")
        for seed in (0, 1)
    ]
    items = postings.groupBy("item").agg(
        F.count("*").alias("owners"), F.count_if("leads").alias("leaders"), *digests
    )
    representatives = (
        items.filter("owners > 1 AND leaders > 0")
        .groupBy("digest_0", "digest_1", "owners", "leaders")
        .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
    )
    return join_skewed(postings, representatives.drop("digest_0", "digest_1"), ["item"])


def _generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Generate a (``smaller``, ``larger``) set pair for each shared item flagged ``leads`` in the smaller set.

    Each item's self-join is split into a grid of tiles spread over a fixed number of partitions, because
    Spark sizes a join by its input, whereas here the output can be much larger.
    """
    postings = materialize(postings, "postings")

    def assign_tile(count_col: str) -> Column:
        return F.pmod(
            F.xxhash64("owner"), F.ceil(F.col(count_col) / _SETS_PER_TILE)
        ).alias(f"tile_of_{count_col}")

    def explode_tiles(count_col: str) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / _SETS_PER_TILE) - 1)
        ).alias(f"tile_of_{count_col}")

    set_key = F.struct("size", "owner")
    left = postings.filter("leads").select(
        "item",
        set_key.alias("smaller"),
        assign_tile("leaders"),
        explode_tiles("owners"),
    )
    right = postings.select(
        "item",
        "weight",
        set_key.alias("larger"),
        explode_tiles("leaders"),
        assign_tile("owners"),
    )
    keys = ["item", "tile_of_leaders", "tile_of_owners"]
    parallelism = get_parallelism(postings.sparkSession)
    return (
        left.repartition(parallelism, *keys)
        .join(right.repartition(parallelism, *keys), keys)
        .filter("smaller < larger")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    is_ordered = F.col("smaller.owner") < F.col("larger.owner")
    set_a = F.when(is_ordered, F.col("smaller")).otherwise(F.col("larger"))
    set_b = F.when(is_ordered, F.col("larger")).otherwise(F.col("smaller"))
    return pairs.select(
        set_a["owner"].alias("owner_a"),
        set_b["owner"].alias("owner_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        "shared",
    )
