"""Select rows without shuffling their texts, using bounded samples and an id bitmap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quickhook.functions.expressions import aggregate, derive
from quickhook.sources.scratch import checkpoint

# The bitmap has at most one row per 64 bits, which caps the broadcast at about two million rows.
BITMAP_BITS = 1 << 27


def bounded_sample(df: DataFrame, max_rows: int, key: str) -> DataFrame:
    """Sample up to `max_rows` rows deterministically by the hash of `key`. Inputs within the limit are kept in full."""
    bucket_expr = f"pmod(xxhash64({key}, 'sample'), {max(df.count(), 1)})"
    return (
        df.filter(f"{bucket_expr} < {2 * max_rows}")
        .orderBy(F.expr(bucket_expr), F.expr(key))
        .limit(max_rows)
    )


def with_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto a bounded `sample` by `doc_id`, then deduplicate, repartition and checkpoint the result."""
    joined = docs.select("doc_id", "text").join(sample.hint("broadcast"), "doc_id")
    deduplicated = aggregate(joined, sample.columns, text="min(text)")
    return checkpoint(
        deduplicated.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def mark_ids(
    df: DataFrame, members: DataFrame, flag_col: str, bits: int = BITMAP_BITS
) -> DataFrame:
    """Add a flag that is true for every row whose `doc_id` is in `members`, with possible false positives.

    Ids are hashed into a fixed-size bitmap that is broadcast to avoid shuffling `df`. The false positive rate grows
    with the number of members, so callers must run an exact check on flagged rows.
    """
    bit_index = f"pmod(xxhash64(doc_id), {bits})"
    word_index = f"{bit_index} DIV 64"
    mask = f"shiftleft(1L, int({bit_index} % 64))"
    bitmap = aggregate(
        members.selectExpr(f"{word_index} AS _word", f"{mask} AS bit"),
        ["_word"],
        _bits="bit_or(bit)",
    )
    joined = df.join(
        checkpoint(bitmap).hint("broadcast"), F.expr(f"{word_index} = _word"), "left"
    )
    return derive(joined, **{flag_col: f"coalesce(_bits & {mask}, 0) != 0"}).drop(
        "_word", "_bits"
    )
