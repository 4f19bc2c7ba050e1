"""Mix data sources to target weights by Poisson resampling, using only DataFrame operations."""

from collections.abc import Mapping
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from millrace.operators.grouping import summarize
from millrace.operators.joins import broadcast_if_small, lookup_join
from millrace.runtime import materialize, get_shuffle_partitions

CHAR_COUNT_EXPR = "coalesce(length(text), 0) + 1"
"""Document size in characters, plus one for the end-of-document marker."""

_COPIES_PER_STEP = 256


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    size: str = CHAR_COUNT_EXPR,
) -> DataFrame:
    """Return documents, source_size, target_weight and rate (expected copies per document) for each source.

    The target mixture size is `epochs` times the corpus size, measured by the SQL expression `size`. Weights are
    normalized to sum to one over the sources present, and unlisted sources get zero weight. If `weights` is None, each
    source is weighted by its size raised to `exponent`, which downweights the largest. Null counts as its own source.
    """
    if not all(
        isfinite(value) and value >= 0 for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError("Weights and epochs must be finite and not negative.")
    source_sizes = summarize(
        docs.selectExpr("source", f"{size} AS size"),
        ["source"],
        documents="count(*)",
        source_size="sum(size)",
    )
    weight = (
        F.pow("source_size", exponent)
        if weights is None
        else _lookup_source_weight(weights)
    )
    weighted = materialize(
        source_sizes.withColumn(
            "weight", when(col("source_size") > 0, weight).otherwise(0.0)
        )
    )
    corpus_size, total_weight = weighted.selectExpr(
        "sum(source_size)", "sum(weight)"
    ).first()
    target_weight = col("weight") / (total_weight or 1.0)
    rate = coalesce(
        try_divide(target_weight * float(epochs * (corpus_size or 0)), "source_size"),
        lit(0.0),
    )
    return weighted.select(
        "source",
        "documents",
        "source_size",
        target_weight.alias("target_weight"),
        rate.alias("rate"),
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, copy_column: str | None = None
) -> DataFrame:
    """Replicate each row Poisson(rate) times, using its source's rate, and globally shuffle the result.

    `rates` comes from `compute_sampling_rates`; sources missing from it are dropped. A row's copy count and sort keys
    depend only on the seed and its doc_id (or its text if doc_id is null), so reruns and task retries are deterministic
    and duplicate rows get equal counts. All columns are preserved. `copy_column` adds or replaces a column holding the
    zero-based copy index.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    cdfs = materialize(_build_poisson_cdfs(rates))
    doc_count, max_copies = cdfs.selectExpr(
        "sum(documents)", "max(fewest + size(cumulative))"
    ).first()
    hashed_docs = docs.selectExpr(
        "struct(*) AS row",
        "source",
        f"xxhash64({seed}L, doc_id, IF(doc_id IS NULL, text, NULL)) AS draw",
    )
    with_copy_counts = _join_distributions(
        hashed_docs, cdfs, (doc_count or 0) / num_partitions
    ).selectExpr(
        "row",
        "draw",
        f"fewest + size(filter(cumulative, below -> below <= {_hash_to_uniform('draw')})) AS copies",
    )
    copy_chunks = with_copy_counts.selectExpr(
        "*",
        f"explode(IF(copies > 0, sequence(0L, copies - 1, {_COPIES_PER_STEP}), NULL)) AS step",
    )
    if (max_copies or 0) > _COPIES_PER_STEP:
        # Avoid skew: otherwise the few tasks that read a small, heavily upsampled source would write all its copies.
        copy_chunks = copy_chunks.repartition(num_partitions, "draw", "step")
    copies = copy_chunks.selectExpr(
        "row",
        "draw",
        f"explode(sequence(step, least(step + {_COPIES_PER_STEP}, copies) - 1)) AS copy_no",
    ).selectExpr(
        "row", "copy_no", f"{_hash_to_uniform('xxhash64(draw, copy_no)')} AS place"
    )
    # The sort key is uniformly distributed, so range partitioning needs no sampling pass.
    shuffled = copies.repartitionById(
        num_partitions, expr(f"int(place * {num_partitions})")
    ).sortWithinPartitions("place")
    row = (
        col("row").withField(copy_column, col("copy_no")) if copy_column else col("row")
    )
    return shuffled.select(row.alias("row")).select("row.*")


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    map_args = [
        lit(arg)
        for name, weight in weights.items()
        if name is not None
        for arg in (name, float(weight))
    ]
    source_weight = (
        try_element_at(create_map(*map_args), col("source")) if map_args else lit(None)
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        coalesce(source_weight, lit(0.0))
    )


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build a Poisson CDF for each source, where cumulative[i] is P(copies <= fewest + i).

    The truncated tails have total probability below 2 ** -53, the resolution of a uniform draw. Probabilities are
    computed from ratios of consecutive terms, because exp(-rate) underflows to zero for high rates.
    """
    support = rates.filter("rate > 0").selectExpr(
        "source",
        "documents",
        "rate",
        "explode(sequence(greatest(floor(rate - 9 * sqrt(rate)), 0L), ceil(rate + 9 * sqrt(rate)) + 25)) AS copies",
    )
    running_window = "OVER (PARTITION BY source ORDER BY copies)"
    masses = support.selectExpr(
        "*", f"exp(sum(ln(rate / greatest(copies, 1))) {running_window}) AS mass"
    )
    cdf_values = masses.selectExpr(
        "*",
        f"sum(mass) {running_window} / sum(mass) OVER (PARTITION BY source) AS share",
    )
    cdf_expr = "sort_array(collect_list(share))"
    return summarize(
        cdf_values, ["source", "documents"], fewest="min(copies)", cumulative=cdf_expr
    )


def _join_distributions(
    hashed_docs: DataFrame, cdfs: DataFrame, docs_per_partition: float
) -> DataFrame:
    """Join documents to their source's CDF, broadcasting if small. Sources above `docs_per_partition` are salted."""
    num_partitions = get_shuffle_partitions(hashed_docs.sparkSession)
    hot_keys = (
        cdfs.filter(col("documents") > docs_per_partition)
        .select(xxhash64("source"))
        .collect()
    )
    num_salts = (
        when(xxhash64("source").isin([key for (key,) in hot_keys]), num_partitions)
        .otherwise(1)
        .cast("long")
    )
    salted_cdfs = cdfs.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    entry_count = salted_cdfs.selectExpr("coalesce(sum(size(cumulative)), 0)").first()[
        0
    ]
    salted_docs = hashed_docs.withColumn("salt", pmod("draw", num_salts))
    return lookup_join(
        salted_docs,
        broadcast_if_small(salted_cdfs, entry_count),
        ["source", "salt"],
        "inner",
    )


def _hash_to_uniform(hash_expr: str) -> str:
    """Return a SQL expression that maps the 53 high bits of a hash to a uniform value in [0, 1)."""
    return f"shiftrightunsigned({hash_expr}, 11) / {2**53}D"
