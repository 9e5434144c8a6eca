"""Find pairs of funds that hold nearly the same instruments in a month.

Identical portfolios are first deduplicated to one representative (the ``model`` column). MinHash LSH then
generates candidate pairs of representatives, which are verified exactly and expanded back into fund pairs.
Portfolios are kept as one row per instrument throughout, so no fund is too large for a task.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND, INSTRUMENT, MONTH
from fundmix.operators.ordering import running_totals
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.scratch import Saved

# Baseline similarity between unrelated funds, due to widely held instruments.
_BACKGROUND_SIMILARITY = 0.1

# Target rows per salt when splitting large buckets and large groups of identical portfolios.
ROWS_PER_SALT = 100


def choose_lsh_params(
    num_portfolios: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Hashes per band grow with the portfolio count to keep random collisions per portfolio low. The band count
    limits the false negative rate to ``miss_rate`` for pairs right at the threshold.
    """
    hashes_per_band = max(
        5, math.ceil(math.log(max(num_portfolios, 1), 1 / _BACKGROUND_SIMILARITY))
    )
    return (
        math.ceil(math.log(miss_rate, max(1 - threshold**hashes_per_band, miss_rate))),
        hashes_per_band,
    )


def mirror_portfolios(
    positions: DataFrame,
    threshold: Fraction = Fraction(4, 5),
    min_instruments: int = 5,
    miss_rate: float = 0.002,
    piece_size: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return fund pairs whose instrument sets in a month have a Jaccard similarity of at least ``threshold``.

    There are no false positives, and identical portfolios are never missed.
    """
    holdings = Saved(
        drop_null_keys(positions, [FUND, INSTRUMENT])
        .select(MONTH, FUND, INSTRUMENT)
        .distinct()
    ).rows
    funds = Saved(_assign_representatives(holdings, min_instruments, piece_size))
    representatives = funds.rows.filter(F.col(FUND) == F.col("model")).select(
        MONTH, FUND, "size", "pieces"
    )
    buckets = _assign_lsh_buckets(
        holdings.join(representatives, [MONTH, FUND]),
        *choose_lsh_params(funds.count, float(threshold), miss_rate),
    )
    shared_buckets = _find_shared_buckets(buckets, piece_size)
    if shared_buckets.metrics["crowded"]:
        shared_buckets = _find_shared_buckets(
            _apply_prefix_filter(shared_buckets.rows, holdings, threshold), piece_size
        )
    similar_pairs = _verify_candidates(
        _generate_candidate_pairs(shared_buckets.rows, threshold), holdings, threshold
    )
    portfolio = F.struct(FUND, "size", "pieces")
    self_pairs = representatives.select(
        MONTH,
        portfolio.alias("a"),
        portfolio.alias("b"),
        F.col("size").alias("shared_instruments"),
    )
    return _expand_to_fund_pairs(similar_pairs.unionByName(self_pairs), funds.rows)


def _pieces(row_count: Column, piece_size: int) -> Column:
    return F.ceil(row_count / piece_size)


def _hash_salt(fund_col: str, num_salts_col: str) -> Column:
    return F.pmod(F.xxhash64(fund_col), F.col(num_salts_col))


def _explode_salts(num_salts_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_salts_col) - 1))


def _assign_representatives(
    holdings: DataFrame, min_instruments: int, piece_size: int
) -> DataFrame:
    """Assign each large enough portfolio a representative: the smallest fund id with the same 128-bit fingerprint."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), INSTRUMENT)).alias(half)
        for half in ("left", "right")
    ]
    portfolios = holdings.groupBy(MONTH, FUND).agg(
        F.count("*").alias("size"), *hash_halves
    )
    portfolios = portfolios.filter(F.col("size") >= min_instruments)
    fingerprint = [MONTH, "size", "left", "right"]
    representatives = portfolios.groupBy(*fingerprint).agg(
        F.min(FUND).alias("model"), _pieces(F.count("*"), piece_size).alias("pieces")
    )
    return portfolios.join(prepare_for_skew_join(representatives), fingerprint).select(
        MONTH, FUND, "size", "model", "pieces"
    )


def _assign_lsh_buckets(
    representative_holdings: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Assign one ``bucket`` per representative and band. Hashes are seeded by month so that misses do not persist."""
    seeded = representative_holdings.withColumn("seed", F.xxhash64(MONTH, INSTRUMENT))
    # Co-locate each portfolio in one partition (a few if large) so partial aggregation reduces the band shuffle.
    repartitioned = seeded.repartition(
        MONTH, FUND, F.pmod("seed", _pieces(F.col("size"), ROWS_PER_SALT))
    )
    banded = repartitioned.withColumn("band", F.explode(F.lit(list(range(num_bands)))))
    minhashes = [
        F.min(F.xxhash64("seed", F.col("band") * hashes_per_band + i))
        for i in range(hashes_per_band)
    ]
    buckets = banded.groupBy(MONTH, FUND, "size", "pieces", "band").agg(
        F.xxhash64(*minhashes).alias("bucket")
    )
    return buckets.select(
        MONTH, "bucket", FUND, "size", "pieces", F.lit(True).alias("seeks")
    )


def _find_shared_buckets(buckets: DataFrame, piece_size: int) -> Saved:
    """Keep entries in buckets with multiple representatives. ``crowded`` counts those in buckets that need salting."""
    entries = Saved(buckets)
    shared_buckets = (
        entries.rows.groupBy(MONTH, "bucket").count().filter(F.col("count") > 1)
    )
    salt_counts = shared_buckets.select(
        MONTH, "bucket", _pieces(F.col("count"), piece_size).alias("bucket_pieces")
    )
    skewed_count = F.count_if(F.col("bucket_pieces") > 1)
    return entries.replaced_by(
        entries.rows.join(prepare_for_skew_join(salt_counts), [MONTH, "bucket"]),
        crowded=skewed_count,
    )


def _apply_prefix_filter(
    entries: DataFrame, holdings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Split skewed buckets by prefix filtering on their members' rarest instruments, without losing true pairs.

    Many funds can share a core of instruments without being similar. With instruments sorted rarest first and a
    threshold t, the suffix starting at the first common instrument of two similar portfolios covers at least t of
    each, and 2t / (1 + t) of the smaller (Xiao, Wang, Lin and Yu, 2008). Only entries that meet the first bound
    are kept, and only those that meet the second probe for candidates (``seeks``).
    """
    is_skewed = F.col("bucket_pieces") > 1
    skewed_entries = entries.filter(is_skewed).drop("seeks")
    skewed_holdings = holdings.join(
        prepare_for_skew_join(skewed_entries.select(MONTH, FUND, "size").distinct()),
        [MONTH, FUND],
    )
    with_frequency = skewed_holdings.join(
        prepare_for_skew_join(skewed_holdings.groupBy(MONTH, INSTRUMENT).count()),
        [MONTH, INSTRUMENT],
    )
    # Break frequency ties by hash. Any remaining ties are all counted, which can only retain extra entries.
    sort_key = -(F.col("count") * 2**20 + F.pmod(F.xxhash64(INSTRUMENT), 2**20))
    with_sort_key = with_frequency.withColumns(
        {"backwards": sort_key, "rest": F.lit(1)}
    )
    size, suffix_size = F.col("size"), F.col("rest")
    prefixes = (
        running_totals(with_sort_key, [MONTH, FUND], "backwards", 2**14, ["rest"])
        .filter(_meets_threshold(suffix_size, size, threshold))
        .select(
            MONTH,
            FUND,
            INSTRUMENT,
            _meets_threshold(suffix_size, size, 2 * threshold / (1 + threshold)).alias(
                "seeks"
            ),
        )
    )
    rebucketed = skewed_entries.join(prefixes, [MONTH, FUND]).withColumn(
        "bucket", F.xxhash64("bucket", INSTRUMENT)
    )
    return (
        entries.filter(~is_skewed)
        .unionByName(rebucketed.drop(INSTRUMENT))
        .drop("bucket_pieces")
    )


def _generate_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of representatives ``a`` and ``b`` that share a bucket and are close enough in size to match."""
    portfolio = F.struct(FUND, "size", "pieces")
    join_keys = [MONTH, "bucket", "piece"]
    probes = entries.filter("seeks").withColumn(
        "piece", _hash_salt(FUND, "bucket_pieces")
    )
    replicated = entries.withColumn("piece", _explode_salts("bucket_pieces"))
    pairs = probes.select(*join_keys, portfolio.alias("a")).join(
        replicated.select(*join_keys, portfolio.alias("b"), "seeks"), join_keys
    )
    dedup_filter = (F.col("a") < F.col("b")) | ~F.col("seeks")
    size_filter = _meets_threshold(
        F.least("a.size", "b.size"), F.greatest("a.size", "b.size"), threshold
    )
    ordered_pair = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return (
        pairs.filter(dedup_filter & size_filter).select(MONTH, *ordered_pair).distinct()
    )


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _union_size() -> Column:
    return F.col("a.size") + F.col("b.size") - F.col("shared_instruments")


def _verify_candidates(
    candidates: DataFrame, holdings: DataFrame, threshold: Fraction
) -> DataFrame:
    holdings_a = candidates.withColumn(FUND, F.col(f"a.{FUND}")).join(
        holdings, [MONTH, FUND]
    )
    shared_holdings = holdings_a.withColumn(FUND, F.col(f"b.{FUND}")).join(
        holdings, [MONTH, FUND, INSTRUMENT]
    )
    overlap_counts = shared_holdings.groupBy(MONTH, "a", "b").agg(
        F.count("*").alias("shared_instruments")
    )
    return overlap_counts.filter(
        _meets_threshold(F.col("shared_instruments"), _union_size(), threshold)
    )


def _expand_to_fund_pairs(
    representative_pairs: DataFrame, funds: DataFrame
) -> DataFrame:
    """Expand each representative in a pair to the funds it represents, using salted joins."""
    pairs = representative_pairs
    salted_funds = funds.select(
        MONTH, "model", _hash_salt(FUND, "pieces").alias("piece"), FUND
    )
    for side in "ab":
        members = salted_funds.withColumnRenamed(FUND, f"of_{side}")
        replicated = pairs.withColumn("model", F.col(f"{side}.{FUND}")).withColumn(
            "piece", _explode_salts(f"{side}.pieces")
        )
        pairs = replicated.join(members.hint("merge"), [MONTH, "model", "piece"]).drop(
            "model", "piece"
        )
    dedup_filter = (F.col(f"a.{FUND}") != F.col(f"b.{FUND}")) | (
        F.col("of_a") < F.col("of_b")
    )
    return pairs.filter(dedup_filter).select(
        MONTH,
        F.least("of_a", "of_b").alias("fund_a"),
        F.greatest("of_a", "of_b").alias("fund_b"),
        "shared_instruments",
        (F.col("shared_instruments") / _union_size()).alias("jaccard"),
    )
