"""Train pairs of Zstandard dictionaries for classifying text as toxic or ordinary.

Toxic text is mostly ordinary text with a small amount of abuse. Zstandard's built-in trainer selects frequent content,
so it would produce nearly the same dictionary for both classes. This module instead selects discriminative content by
comparing per-class counts over a sample.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.llm.texts import TEXT, byte_lookup_table
from quickhook.operators.lookup import Lookup
from quickhook.sources.scratch import checkpoint

LOWERED = f"lower({TEXT})"

# Words are runs of letters, digits and non-ASCII characters, defined both as a regex and as a byte lookup table.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
WORD_BYTES = byte_lookup_table(
    [*(string.ascii_lowercase + string.digits).encode(), *range(0x80, 0x100)]
)

# An n-gram is considered toxic if its toxic-to-ordinary frequency ratio and its likelihood-ratio statistic both exceed
# these thresholds. Words are tested in full and by their prefixes (stems) in this length range.
MIN_RATIO = 20
MIN_SIGNIFICANCE = 20
STEM_CHARS = (4, 8)

# Passages are detected by word trigrams. A trigram's context is the word at this offset from its start, beyond the
# phrase itself. Only trigrams that occur in at least MIN_CONTEXTS distinct contexts are candidates.
TRIGRAM_CONTEXT = 12
MIN_CONTEXTS = 4

N_FOLDS = 3


@dataclass(frozen=True)
class Dictionaries:
    """The contents of the toxic and ordinary Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes


def train_dictionaries(sample: DataFrame) -> list[tuple[Dictionaries, Dictionaries]]:
    """Train word and phrase dictionaries from texts with `label` and `fold` columns.

    Returns one entry per held-out fold, followed by one trained on all folds. Dictionaries are not truncated, so their
    size is bounded only by the sample.
    """
    words_expr = f"regexp_extract_all({LOWERED}, {literal(WORD_PATTERN)}, 0) AS words"
    texts = sample.selectExpr("label", "fold", "xxhash64(text) AS text_id", words_expr)
    bigrams = derive(
        texts, pair="explode(arrays_zip(words, slice(words, 2, size(words))))"
    )
    counts = checkpoint(
        _count_distinct_contexts(
            derive(bigrams, unit="pair.words", context="hash(pair['1'])")
        )
    )
    priors = checkpoint(
        aggregate(
            counts, ["left_out"], share="(sum(toxic) + 1) / (sum(toxic + ordinary) + 2)"
        )
    )
    return list(
        zip(
            _build_dictionaries(_words(counts, priors)),
            _build_dictionaries(_extract_passages(texts, priors)),
        )
    )


def _words(counts: DataFrame, priors: DataFrame) -> DataFrame:
    """Assign each word in the sample to the toxic class if it has a toxic stem, and to the ordinary class otherwise."""
    stems = ", ".join(
        f"left(word || ' ', {n})" for n in range(STEM_CHARS[0], STEM_CHARS[1] + 1)
    )
    words = counts.withColumnRenamed("unit", "word")
    by_stem = derive(
        words, unit=f"explode(array_distinct(array({stems}, word || ' ')))"
    )
    toxic_stems = _select_toxic_ngrams(
        aggregate(
            by_stem, ["left_out", "unit"], toxic="sum(toxic)", ordinary="sum(ordinary)"
        ),
        priors,
    )
    toxic_words = by_stem.filter("toxic >= ordinary").join(
        toxic_stems.sized(), ["left_out", "unit"], "left_semi"
    )
    entries = derive(words, is_toxic="false").unionByName(
        derive(toxic_words, is_toxic="true").drop("unit")
    )
    classified = aggregate(
        entries,
        ["left_out", "word"],
        is_toxic="max(is_toxic)",
        n="max(IF(is_toxic, toxic, ordinary))",
    )
    return classified.filter("n > 0").withColumnRenamed("word", "entry")


def _extract_passages(texts: DataFrame, priors: DataFrame) -> DataFrame:
    """Extract spans covered by toxic trigrams for the toxic class, and add an ordinary usage of each of their words to
    both classes. A word alone then compresses no better with either dictionary, so only its context matters.
    """
    starts_expr = "explode(IF(size(words) < 3, array(), sequence(0, size(words) - 3)))"
    trigram_expr = "concat_ws(' ', words[at], words[at + 1], words[at + 2])"
    trigrams = derive(
        derive(texts, at=starts_expr),
        unit=trigram_expr,
        context=f"hash(get(words, at + {TRIGRAM_CONTEXT}))",
    )
    trigrams = derive(trigrams.drop("words"), key="xxhash64(unit)")
    context_counts = aggregate(
        trigrams.filter("label = 1"), ["key"], n="count(DISTINCT context)"
    )
    recurring = Lookup.of(context_counts.filter(f"n >= {MIN_CONTEXTS}"))
    candidates = checkpoint(trigrams.join(recurring.sized(), "key", "left_semi"))
    toxic_trigrams = _select_toxic_ngrams(_count_distinct_contexts(candidates), priors)

    matches = (
        candidates.filter("label = 1")
        .join(toxic_trigrams.sized(), "unit")
        .filter("fold != left_out")
        .distinct()
    )
    with_span_ids = derive(
        matches,
        chain="at - row_number() OVER (PARTITION BY left_out, text_id ORDER BY at)",
    )
    last_words_expr = "transform(sort_array(collect_list(struct(at, unit))), one -> substring_index(one.unit, ' ', -1))"
    passage_expr = (
        f"concat_ws(' ', substring_index(min_by(unit, at), ' ', 2), {last_words_expr})"
    )
    spans = aggregate(
        with_span_ids, ["left_out", "text_id", "chain"], entry=passage_expr
    )
    passages = checkpoint(aggregate(spans, ["left_out", "entry"], n="count(*)"))

    passage_words = Lookup.of(
        passages.selectExpr("left_out", "explode(split(entry, ' ')) AS word").distinct()
    )
    ordinary_usages = derive(
        trigrams.filter("label = 0"), word="substring_index(unit, ' ', 1)"
    ).join(passage_words.sized(), "word")
    background = aggregate(
        ordinary_usages.filter("fold != left_out"),
        ["left_out", "word"],
        entry="min_by(unit, key)",
    )
    shared_entries = background.selectExpr(
        "left_out", "entry", "0L AS n", "explode(array(true, false)) AS is_toxic"
    )
    return shared_entries.union(derive(passages, is_toxic="true"))


def _count_distinct_contexts(occurrences: DataFrame) -> DataFrame:
    """Count the distinct contexts of each `unit` in `toxic` and `ordinary` text, per held-out fold (`left_out`).

    Counting distinct contexts keeps duplicate documents and boilerplate from inflating the counts.
    """
    contexts = aggregate(
        occurrences, ["unit", "context", "label"], folds="bit_or(shiftleft(1, fold))"
    )
    count_exprs = [
        f"named_struct('left_out', {fold}, 'toxic', count_if(label = 1 AND folds != {1 << fold}),"
        f" 'ordinary', count_if(label = 0 AND folds != {1 << fold}))"
        for fold in range(N_FOLDS + 1)
    ]
    per_unit = aggregate(contexts, ["unit"], counts=f"array({', '.join(count_exprs)})")
    return per_unit.selectExpr("unit", "inline(counts)").filter("toxic + ordinary > 0")


def _select_toxic_ngrams(counts: DataFrame, priors: DataFrame) -> Lookup:
    candidates = counts.filter("toxic > 0").withColumnsRenamed(
        {"toxic": "a", "ordinary": "b"}
    )
    g_statistic = "2 * (a * ln(a / (a + b) / share) + IF(b = 0, 0, b * ln(b / (a + b) / (1 - share))))"
    is_toxic = f"a / share > {MIN_RATIO} * (b + 0.5D) / (1 - share) AND {g_statistic} > {MIN_SIGNIFICANCE}"
    return Lookup.of(
        candidates.join(priors.hint("broadcast"), "left_out")
        .filter(is_toxic)
        .select("left_out", "unit")
    )


def _build_dictionaries(entries: DataFrame) -> list[Dictionaries]:
    """Concatenate entries into dictionaries. Frequent ones go last, nearest the input, where references are cheapest."""
    content_expr = "array_join(sort_array(collect_list(struct(n, ~xxhash64(entry), entry))).entry, ' ')"
    rows = aggregate(entries, ["left_out", "is_toxic"], content=content_expr).collect()
    contents = {
        (row.left_out, row.is_toxic): f" {row.content} ".encode() for row in rows
    }
    return [
        Dictionaries(
            *[contents.get((fold, is_toxic), b"") for is_toxic in (True, False)]
        )
        for fold in range(N_FOLDS + 1)
    ]
