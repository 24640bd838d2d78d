"""Detect credentials in text using known patterns and compression-based novelty scores.

A value following a sensitive name may be a secret, or just `DEFAULT_ACCESS_TOKEN_NAME`. The latter is predictable from
the surrounding code and the corpus's identifiers. To tell them apart, Zstandard compresses the context with and
without the value, using those identifiers as its dictionary. The size difference is normalised by the difference for
the same characters in random order, so hexadecimal and Base64 secrets get comparable scores.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, literal
from quickhook.llm.compression import make_compressed_size_fn
from quickhook.llm.texts import TEXT, TextBatch, apply_text_kernel
from quickhook.sources.scratch import checkpoint_with_metrics

NOVEL = "novel"

# Known secret formats as (kind, regex, minimum length of the capture group).
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
KINDS = (*[kind for kind, _, _ in SECRET_PATTERNS], NOVEL)

# Names that indicate a secret. They must match a whole identifier segment, as in `db_password` or `authToken`.
PASSWORD = "pass(?:word|wd|phrase|code)"
SENSITIVE_NAME = (
    f"(?:api|access|auth|private|secret)?(?:key|token)|{PASSWORD}|pass|pwd|secret|credential"
    "|auth(?:ori[sz]ation|entication)?|bearer|signature|session(?:id)?|cookie"
)
CAMEL_CASE_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
SENSITIVE_IDENTIFIER = rf"""(?:(?<![A-Za-z])|{CAMEL_CASE_BOUNDARY})(?i:(?:{SENSITIVE_NAME})s?)(?:(?![A-Za-z])|{CAMEL_CASE_BOUNDARY})[\w.-]{{0,64}}["'\]]{{0,2}}"""

# A value is a candidate if it is assigned to a sensitive identifier or is the password in a URL. After an auth scheme
# or the phrase "password is", plain words are ignored because those prefixes also occur in prose.
VALUE_CHARACTER = "[A-Za-z0-9+/_=.~!#$%^&*-]"
ASSIGNMENT_PREFIX = rf"""{SENSITIVE_IDENTIFIER}[ \t]*(?:=>|:=|[:=])[ \t]*["'`]?(?i:(?:bearer|basic|token) )?"""
PHRASE_PREFIX = rf"""\b(?i:bearer|{PASSWORD} is) ["'`]?(?![A-Za-z][a-z-]*[.!]*(?!{VALUE_CHARACTER}))"""
CANDIDATE_PATTERN = rf"(?:{ASSIGNMENT_PREFIX}|{PHRASE_PREFIX})({VALUE_CHARACTER}+)|://[\w.%-]+:({VALUE_CHARACTER}+)@"
PREFILTER_PATTERN = rf"(?i:{SENSITIVE_NAME})|AKIA|[0-9a-f]{{24}}|://[\w.%-]+:"

# Number of context characters on each side of a value.
CONTEXT_SIZE = 256

# Words commonly used in placeholders and configuration keys.
COMMON_IDENTIFIERS = """
    access account application authentication authorization bearer certificate change changeme client config
    configuration connection credentials current database default development dummy encryption environ environment
    example field file from generate getenv header here identifier insert manager name number options parameter
    password path placeholder private process production provider public redacted refresh replace request required
    response secret server service session settings signature store string system test token user username value
    variable with your 0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
""".split()

SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "novelty": pa.float64(),
    }
)
SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"

Span = tuple[str, int, int, float | None]


def build_identifier_dictionary(docs: DataFrame, min_share: float = 2e-6) -> bytes:
    """Build a dictionary of words that often follow an assigned or called sensitive name on the same line in `docs`.

    To stop a secret from lowering its own novelty, candidate values are removed, snippets are deduplicated and a word
    must occur in at least three. It must also account for `min_share` of the counted words. All qualifying words are
    kept, and there can be at most 1 / `min_share` of them.
    """
    snippet_regex = literal(
        rf"{SENSITIVE_IDENTIFIER}[ \t]*[:=(][^\n]{{0,{CONTEXT_SIZE}}}"
    )
    word_regex = literal("[A-Z]?[a-z]{3,24}|[A-Z]{4,24}")
    snippets = docs.selectExpr(
        f"explode(regexp_extract_all({TEXT}, {snippet_regex}, 0)) AS stretch"
    ).distinct()
    redacted = f"regexp_replace(stretch, {literal(CANDIDATE_PATTERN)}, ' ')"
    words = snippets.selectExpr(
        f"explode(array_distinct(regexp_extract_all({redacted}, {word_regex}, 0))) AS word"
    )
    counts = aggregate(words.selectExpr("lower(word) AS word"), ["word"], n="count(*)")
    counts, (n_words,) = checkpoint_with_metrics(counts, n_words="coalesce(sum(n), 0)")
    frequent = sorted(
        counts.filter(f"n >= {literal(max(3.0, min_share * n_words))}")
        .select("n", "word")
        .collect()
    )
    return "_".join([*(word for _, word in frequent), *COMMON_IDENTIFIERS]).encode()


def find_secrets(
    docs: DataFrame,
    dictionary: bytes | None = None,
    min_novelty: float = 0.85,
    min_bytes: int = 10,
) -> DataFrame:
    """Return each document's `doc_id` and `spans` (kind, start, end, novelty), sorted by start, then `KINDS` order.

    Offsets are zero-based code points with exclusive ends. A known pattern yields the span of its full match, with
    null novelty. A candidate value not covered by such a span is reported as `novel` if it adds at least `min_bytes`
    compressed bytes, and at least `min_novelty` times the bytes added by its shuffled characters. The dictionary is
    built from `docs` unless provided. There is no length limit on values or texts. Null or empty text has no spans,
    and duplicate rows get identical spans.
    """
    scanner = _Scanner(
        build_identifier_dictionary(docs) if dictionary is None else dictionary,
        min_novelty,
        min_bytes,
    )
    return docs.select("doc_id", apply_text_kernel(scanner, SPANS_TYPE).alias("spans"))


@dataclass
class _Scanner:
    dictionary: bytes
    min_novelty: float
    min_bytes: int

    def __call__(self, texts: TextBatch) -> pa.ListArray:
        strings = texts.to_arrow()
        spans = [[]] * len(texts)
        for i in np.flatnonzero(pc.match_substring_regex(strings, PREFILTER_PATTERN)):
            text = strings[i].as_py().decode()
            known_spans = sorted(_match_known_patterns(text), key=_span_sort_key)
            spans[i] = sorted(
                [*known_spans, *self._novel_values(text, known_spans)],
                key=_span_sort_key,
            )
        return pa.array(spans, pa.list_(SPAN))

    @cached_property
    def _size(self) -> Callable[[bytes], int]:
        return make_compressed_size_fn(self.dictionary, typical_bytes=2 * CONTEXT_SIZE)

    def _novel_values(self, text: str, known_spans: list[Span]) -> Iterator[Span]:
        starts = [span[1] for span in known_spans]
        max_ends = [0, *accumulate((span[2] for span in known_spans), max)]
        for match in re.finditer(CANDIDATE_PATTERN, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if end > max_ends[bisect_right(starts, start)]:
                value_cost, shuffled_cost = self._marginal_bytes(text, start, end)
                if value_cost >= max(self.min_bytes, self.min_novelty * shuffled_cost):
                    yield NOVEL, start, end, value_cost / max(shuffled_cost, 1)

    def _marginal_bytes(self, text: str, start: int, end: int) -> tuple[int, int]:
        """Return the compressed bytes the value adds, as is and shuffled, to its context with any repeats of it removed."""
        value = text[start:end]
        context = (
            text[max(start - CONTEXT_SIZE, 0) : start] + text[end : end + CONTEXT_SIZE]
        ).replace(value, "")
        shuffled = "".join(random.Random(0).sample(value, len(value)))
        base_size, value_size, shuffled_size = (
            self._size(f"{context}_{suffix}".lower().encode())
            for suffix in ("", value, shuffled)
        )
        return value_size - base_size, shuffled_size - base_size


def _match_known_patterns(text: str) -> Iterator[Span]:
    for kind, pattern, min_length in SECRET_PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), None


def _span_sort_key(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])
