"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter

from quickhook.sources.scratch import create_small_dataframe

SYLLABLES = {
    "north": "ka ri tu ne mo la vi sa".split(),
    "south": "ção bé ul dor ñe gu ar pí".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    _bits _lane _word carried digest found fingerprint head identity kept n n_copies n_tokens place posterior
    preference rate score shard signals size slot spans suspect tokens votes whole words dotted.name
""".split()


def prose(draw, n_words, dialect="north"):
    """Generate sentences of synthetic words mixed with stop words, using the random number generator `draw`."""
    words = []
    for position in range(n_words):
        word = "".join(draw.choices(SYLLABLES[dialect], k=draw.randint(2, 4)))
        word = (
            draw.choice(("the", "of", "and", "in", "with"))
            if draw.random() < 0.3
            else word
        )
        words.append(
            word
            + ("." if position % 9 == 8 else "")
            + ("\n" if position % 27 == 26 else " ")
        )
    return "".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def create_documents_df(spark, rows):
    """Create a (doc_id, text) DataFrame with three partitions and extra columns to test for name collisions."""
    df = create_small_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})
    return (
        df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in COLLIDING_COLUMNS])
        .repartition(3)
        .checkpoint()
    )


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def assert_documents(actual_df, expected_rows):
    """Assert that `actual_df` matches the output of `create_documents_df` for `expected_rows`, ignoring row order."""
    assert actual_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert to_multiset(actual_df) == to_multiset(
        (*row, *COLLIDING_COLUMNS) for row in expected_rows
    )


def _make_edge_case_rows():
    rng = random.Random(1)
    base_texts = [
        prose(rng, rng.randint(30, 200), rng.choice(list(SYLLABLES))) for _ in range(40)
    ]
    texts = [
        *base_texts,
        *(
            None,
            "",
            " \t\r\n\v\f",
            "x",
            "Two words",
            "ONE two Three",
            "no\xa0break or\x85blank \0 😀 İß",
        ),
        *(
            base_texts[0],
            base_texts[0] + " ",
            base_texts[1].replace(" ", "\t"),
            base_texts[2] + "tail",
            base_texts[2] + "tale",
        ),
        *(
            "a b c d e f g h " * 3,
            "same line\n\nsame line\n \n \nsame line \nsame line",
            "ha " * 9,
            "#1 <b>| &$5 *7%",
        ),
        # Long enough to span more than two kernel processing blocks.
        prose(rng, 500) * 800,
    ]
    rows = list(enumerate(texts, -3))
    return [
        *rows,
        rows[5],
        rows[5],
        (None, base_texts[3]),
        (None, "nobody's own text"),
        (4, "an id used twice"),
    ]


EDGE_CASE_ROWS = _make_edge_case_rows()
