"""Find every edge between groups of shingle sets without an all-pairs comparison. No step has false negatives.

With shingles ordered by ascending frequency, the first common shingle of two near duplicates is in a short prefix of
both sets. Each set is therefore bucketed by every shingle in its prefix (Chaudhuri, Ganti and Kaushik, 2006).

Templated texts have no rare shingles, so their buckets grow with the corpus. Such buckets are split by the second
common shingle, then by the third, for as long as that saves work. Shingles that occur in exactly the same documents,
such as those spanning one substituted word, are merged into one *token*, so that each split adds information.

The remaining pairs are pruned with bitmaps inside the join (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
Only the pairs that pass are shuffled and verified on their full sets.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.minhash import BITMAP_WORDS
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.scratch import Materializer

# Writing and shuffling one extra bucket entry costs at least as much as comparing this many pairs.
PAIRS_PER_ENTRY = 16


def find_cross_group_edges(
    sets: DataFrame, percent: int, materializer: Materializer
) -> DataFrame:
    """Return (label, other_label) for near duplicates in ``sets`` (doc_id, label, centrality, shingles, bitmap)."""
    pairs = find_candidate_pairs(
        build_bucket_entries(sets, percent, materializer), percent
    )
    with_left_set = lookup(
        pairs, sets.select("doc_id", "shingles"), ["doc_id"], "inner"
    )
    with_both_sets = lookup(
        with_left_set,
        sets.selectExpr("doc_id AS other_id", "shingles AS others"),
        ["other_id"],
        "inner",
    )
    overlap = "size(array_intersect(shingles, others))"
    total_size = "(size(shingles) + size(others))"
    return with_both_sets.filter(
        f"{100 + percent}L * {overlap} >= {percent}L * {total_size}"
    ).select("label", "other_label")


def build_bucket_entries(
    sets: DataFrame,
    percent: int,
    materializer: Materializer,
    pairs_per_entry: float = PAIRS_PER_ENTRY,
) -> DataFrame:
    """Assign sets to buckets so that any two near duplicates in different groups share a bucket ``key``.

    ``bound`` is an upper bound on a set's overlap with another, given that the key holds their first common tokens.
    ``stray`` flags sets outside the group of the most central document containing the first token, so every
    cross-group pair includes at least one flagged set.
    """
    tokens = _find_shared_tokens(sets)
    can_meet_threshold = f"100 * bound >= {percent}L * size"
    prefixes = (
        tokens.withColumns({"key": F.col("token"), "bound": F.col("rest")})
        .filter(can_meet_threshold)
        .drop("token")
    )
    entries = materializer(
        prefixes.join(sets.select("doc_id", "bitmap"), "doc_id"), "prefixes"
    )
    final_entries = []

    @cache
    def get_token_lists() -> DataFrame:
        sorted_tokens = F.sort_array(F.collect_list(F.struct("place", "rest", "token")))
        # A sentinel token shared by all sets covers pairs with no further tokens in common.
        sentinel = F.expr("struct(0 AS place, 0L AS rest, 0L AS token)")
        return materializer(
            tokens.groupBy("doc_id").agg(
                F.array_prepend(sorted_tokens, sentinel).alias("tokens")
            ),
            "tokens",
        )

    while True:
        branch_count = F.expr(
            f"sum(least(place, bound - size * {percent}L div 100 + 1)) AS branches"
        )
        buckets = (
            entries.filter("place > 0")
            .groupBy("key")
            .agg(_pair_count(), branch_count, F.min("size").alias("smallest"))
        )
        oversized_buckets = materializer(
            buckets.filter(F.col("pairs") > pairs_per_entry * F.col("branches")),
            "crowded",
        )
        if oversized_buckets.isEmpty():
            return union_all(*final_entries, entries)
        extended = _extend_prefixes(
            lookup(
                entries, oversized_buckets.select("key", "smallest"), ["key"], "inner"
            ),
            get_token_lists(),
        )
        can_match = f"{can_meet_threshold} AND {100 + percent} * bound >= {percent}L * (size + smallest)"
        extended = materializer(extended.filter(can_match).drop("smallest"), "prefixes")
        split_pair_counts = (
            extended.groupBy("parent", "key")
            .agg(_pair_count())
            .groupBy(F.col("parent").alias("key"))
            .sum("pairs")
        )
        split_buckets = materializer(
            split_pair_counts.toDF("key", "fewer")
            .join(oversized_buckets, "key")
            .filter("2 * fewer <= pairs"),
            "divided",
        )
        final_entries.append(lookup(entries, split_buckets, ["key"], "left_anti"))
        entries = lookup(
            extended, split_buckets.selectExpr("key AS parent"), ["parent"], "left_semi"
        ).drop("parent")


def find_candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Return cross-group pairs that share a bucket and pass the size, overlap bound and bitmap filters.

    Only ``stray`` entries probe for matches, and only among sets no larger than their ``reach``.
    """
    bounded = entries.withColumn(
        "reach", F.expr(f"bound * {100 + percent} div {percent} - size")
    )
    sizes = bounded.groupBy("key", F.col("size").alias("other_size")).agg(
        F.max("reach").alias("best_reach")
    )
    probes = lookup(bounded.filter("stray"), sizes, ["key"], "inner").filter(
        "other_size <= reach AND size <= best_reach"
    )
    other_columns = [
        f"{name} AS other_{name}" for name in ("size", "label", "reach", "bitmap")
    ]
    joined = lookup(
        probes,
        bounded.selectExpr("key", "doc_id AS other_id", *other_columns),
        ["key", "other_size"],
        "inner",
    )
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    bitmap_filter = f"{100 + percent}L * ({hamming_distance}) <= {100 - percent}L * (size + other_size)"
    candidates = joined.filter(
        f"label != other_label AND size <= other_reach AND {bitmap_filter}"
    )
    return candidates.select("doc_id", "other_id", "label", "other_label").distinct()


def _find_shared_tokens(sets: DataFrame) -> DataFrame:
    """Return the tokens that each set shares with other groups.

    ``place`` is the token's rank by descending frequency, and ``rest`` is the cumulative shingle count at that rank.
    """
    with_size = sets.withColumn("size", F.size("shingles"))
    postings = with_size.select(
        "doc_id", "label", "centrality", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("token"),
        F.max_by("label", "centrality").alias("main"),
        F.expr("min(label) != max(label) AS is_contested"),
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "token")
    ranked = lookup(
        postings, shingle_stats.filter("is_contested"), ["shingle"], "inner"
    ).withColumns(
        {
            "place": F.dense_rank().over(frequency_window),
            "rest": F.row_number().over(frequency_window).cast("long"),
            "next": F.lead("token").over(frequency_window),
        }
    )
    last_per_token = ranked.filter("token IS DISTINCT FROM next")
    return last_per_token.selectExpr(
        "doc_id", "label", "size", "label != main AS stray", "token", "place", "rest"
    )


def _extend_prefixes(entries: DataFrame, token_lists: DataFrame) -> DataFrame:
    """Explode each entry into one row per possible next common token. Skipped tokens reduce its overlap bound."""
    exploded = entries.join(token_lists, "doc_id").selectExpr(
        "* EXCEPT (tokens, rest)",
        "tokens[place - 1].rest AS rest",
        "explode(slice(tokens, 1, place)) AS next",
    )
    return exploded.selectExpr(
        "* EXCEPT (key, bound, place, rest, next)",
        "key AS parent",
        "xxhash64(key, next.token) AS key",
        "bound - rest + next.rest AS bound",
        "next.place",
        "next.rest",
    )


def _pair_count() -> Column:
    return F.expr("double(count_if(stray)) * count(*) AS pairs")
