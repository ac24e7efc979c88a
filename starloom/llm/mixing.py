"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a sampling hash (``draw``) from its id and text. A source is repeated for as many full epochs as
fit in its target, and documents that hash below a threshold get one extra copy. The threshold is found without a
sort: word counts are aggregated by source and hash prefix, and only the bucket containing the target is refined.

All budgets use the same hashes, so the samples are nested: a smaller mix is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.groups import group_key, number_rows_within_groups, join_group_stats
from starloom.llm.words import tokenize
from starloom.operators.frames import union_all
from starloom.operators.keys import with_sequence
from starloom.runtime.scratch import materialize
from starloom.runtime.session import apply_defaults

_DRAW_BITS, _BITS_PER_PASS = 60, 12
_BUDGET_KEYS = ["group", "share"]


def _sampling_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "text", "doc_id"), 64 - _DRAW_BITS
    ).alias("draw")


def _with_copy_counts(hashed_docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add per-source statistics and a ``copies`` count to each row, breaking ties at the threshold by row number."""
    rows = join_group_stats(hashed_docs, thresholds).withColumn(
        "copies", F.expr("epochs + int(draw < threshold)")
    )
    if thresholds.where("tied > 0").isEmpty():
        return rows
    is_tied = F.expr("draw = threshold AND tied > 0")
    numbered, _ = number_rows_within_groups(
        rows.where(is_tied), group_key(*_BUDGET_KEYS)
    )
    resolved_ties = numbered.select("row.*", "number").withColumn(
        "copies", F.expr("epochs + int(number < tied)")
    )
    return rows.where(~is_tied).unionByName(resolved_ties.drop("number"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sorted_sources = (
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    sources = materialize(
        sorted_sources.withColumn("order", F.monotonically_increasing_id()), "sources"
    )
    weight = F.get(
        F.lit([float(weight) for weight in cycle]),
        (F.col("place") % len(cycle)).cast("int"),
    )
    return with_sequence(sources, "place", ["order"], first=0).select(
        "source", weight.alias("weight")
    )


def _allocate_budget(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess until no source exceeds its limit."""
    limit = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_uncapped = weight * words_per_weight < limit
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_uncapped, 0).otherwise(limit)),
            F.sum(F.when(is_uncapped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return sources.withColumns(
        {
            "share": F.lit(float(share)),
            "target": F.least(weight * words_per_weight, limit),
        }
    )


def _find_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search's ``bucket`` to the sub-bucket where the cumulative word count reaches ``needs``."""
    histogram = (
        join_group_stats(doc_sizes.where("size > 0"), searches, "inner")
        .where(F.shiftright("draw", shift + _BITS_PER_PASS) == F.col("bucket"))
        .groupBy(*_BUDGET_KEYS, "needs", F.shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.count("*").alias("documents"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy(_BUDGET_KEYS).orderBy("bucket")
    ) - F.col("words")
    return histogram.withColumn("needs", F.col("needs") - preceding_words).where(
        "needs > 0 AND needs <= words"
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each target's number of full ``epochs`` and the hash ``threshold`` that best approximates the remainder.

    If the cutoff falls among rows with the same hash, that hash is the threshold and ``tied`` is how many to sample.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("int"))
    searches = targets.selectExpr(
        *_BUDGET_KEYS, "target - epochs * source_size AS needs", "0L AS bucket"
    )
    threshold_dfs = []
    for shift in reversed(range(0, _DRAW_BITS, _BITS_PER_PASS)):
        buckets = materialize(
            _find_boundary_buckets(doc_sizes, searches, shift), "boundary-buckets"
        )
        resolved = buckets.where("lowest = highest").withColumn(
            "taken", F.expr("floor(documents * needs / words + 0.5)")
        )
        threshold = "lowest + int(taken = documents) AS threshold"
        threshold_dfs.append(
            resolved.selectExpr(*_BUDGET_KEYS, threshold, "taken % documents AS tied")
        )
        searches = buckets.where("lowest < highest").select(
            *_BUDGET_KEYS, "needs", "bucket"
        )
        if searches.isEmpty():
            break
    return targets.join(union_all(threshold_dfs), _BUDGET_KEYS, "left").fillna(
        {"threshold": 0, "tied": 0}
    )


def _compute_sizes_and_thresholds(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float],
    max_epochs: int,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the word count and sampling hash per document, and the threshold per source and share."""
    apply_defaults(docs.sparkSession)
    size = F.size(tokenize("text")).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", group_key("source"), size, _sampling_hash(seed)
        ),
        "document-sizes",
    )
    source_weights = weights.groupBy(group_key("source")).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        doc_sizes.groupBy("group")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "group", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "source-sizes"
    )
    targets = union_all(
        _allocate_budget(sources, share, max_epochs) for share in sorted(set(shares))
    )
    return doc_sizes, materialize(
        _compute_thresholds(doc_sizes, targets), "mix-thresholds"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document (``doc_id``, ``source``, ``text``) for each budget in ``shares``.

    A share is the size of the mix as a multiple of the total word count. It is allocated by ``weights`` (``source``,
    ``weight``), with each source capped at ``max_epochs`` epochs. Returns one row per input row and share:
    ``doc_id``, ``source``, ``share``, ``size`` in words, the source's ``source_size`` and ``target``, ``copies``,
    and the sampled word count ``taken``.

    Documents are never split, so a source misses its target by at most half a document. Rows with the same id and
    text tie, and only as many as the target needs are sampled. A null source forms its own group, a row with a null
    id is hashed by its text, and a null or empty text has size 0. Sources with no words or no positive weight are
    not sampled. Empty input gives empty output, and other columns are ignored.
    """
    doc_sizes, thresholds = _compute_sizes_and_thresholds(
        docs, weights, shares, max_epochs, seed
    )
    return (
        _with_copy_counts(doc_sizes, thresholds)
        .select("doc_id", "source", "share", "size", "source_size", "target", "copies")
        .withColumn("taken", F.col("size") * F.col("copies"))
    )


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting one row per sampled copy with all input columns."""
    _, thresholds = _compute_sizes_and_thresholds(
        docs, weights, [share], max_epochs, seed
    )
    docs_with_copies = _with_copy_counts(
        docs.select(
            F.struct("*").alias("row"), group_key("source"), _sampling_hash(seed)
        ),
        thresholds,
    )
    return docs_with_copies.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("row.*")
