"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import string

from quickhook.llm import queries
from quickhook.llm.compression import make_compressed_size_fn
from quickhook.llm.secret_scan import find_secrets, build_identifier_dictionary
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, create_documents_df, prose

FAKE_HEX_SECRET = "0f3a9c41d27be865a0c9d4e1"
FAKE_AWS_ACCESS_KEY = "AKIA" + "TESTONLY23456789"


def find_secret_spans(spark, texts, **options):
    rows = (
        find_secrets(create_documents_df(spark, list(enumerate(texts))), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for row, text in zip(rows, texts)
    ]


def test_known_patterns_match_leftmost_and_drop_short_matches(spark):
    cases = {
        "😀é PassWord' : 'hunter2!": [("assign", "PassWord' : 'hunter2")],
        "secret=short api_key=abcdef": [("assign", "api_key=abcdef")],
        "token=token=abcdef": [("assign", "token=token=abcdef")],
        "token=token:abcdef": [],
        "token\t= abcdefg, toKen=abcdefg": [],
        f"apikey={FAKE_HEX_SECRET}": [
            ("assign", f"apikey={FAKE_HEX_SECRET}"),
            ("hex", FAKE_HEX_SECRET),
        ],
        f"x{FAKE_AWS_ACCESS_KEY}y {FAKE_AWS_ACCESS_KEY[:-1]} {FAKE_HEX_SECRET[:-1]} {FAKE_HEX_SECRET.upper()}": [
            ("access", FAKE_AWS_ACCESS_KEY)
        ],
    }
    assert find_secret_spans(spark, list(cases)) == list(cases.values())


def test_flags_random_values_in_sensitive_contexts_for_any_alphabet(spark):
    rng = random.Random(4)
    alphabets = (
        string.ascii_letters + string.digits,
        "0123456789ABCDEF",
        string.ascii_letters + "+/",
    )
    templates = (
        "Authorization: Bearer {}",
        'signing_key = "{}"',
        "db://me:{}@host",
        "the passphrase is {}",
    )
    cases = [
        (template, "".join(rng.choices(alphabet, k=28)))
        for template in templates
        for alphabet in alphabets
    ]
    texts = [
        f"{prose(rng, rng.randrange(60))} {template.format(value)} again {value}"
        for template, value in cases
    ]
    assert find_secret_spans(spark, texts) == [[("novel", value)] for _, value in cases]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    texts = [
        "signing_key = DEFAULT_CERTIFICATE_PROVIDER",
        "auth: your-credentials-placeholder",
        "cookie = xxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "def load(quarterly_warehouse, ledger_snapshot):\n    cache_key = quarterly_warehouse.ledger_snapshot",
        "checksum Zk3Qx9VbT7mWp2LrY8cNd5Hs",
    ]
    assert find_secret_spans(spark, texts) == [[]] * len(texts)


def test_ignores_incidental_sensitive_keywords_in_prose(spark):
    texts = [
        "The passenger transportation network grew",
        "Authorities acknowledged the delay",
        "author: Wolfeschlegelsteinhausen",
        "keyboard = Zk3Qx9VbT7mWp2LrY8cN, monkey: Zk3Qx9VbT7mWp2LrY8cN",
        "The bearer acknowledged that a key consideration was overlooked.",
        "Your password is incomprehensible.",
    ]
    assert find_secret_spans(spark, texts) == [[]] * len(texts)


def test_novelty_matches_reference_compression_across_value_lengths(spark):
    def is_novel(template, value):
        shuffled = "".join(random.Random(0).sample(value, len(value)))
        base_size, actual_size, shuffled_size = (
            compressed_size(f"{template.format('')}_{suffix}".lower().encode())
            for suffix in ("", value, shuffled)
        )
        return actual_size - base_size >= max(8, 0.85 * (shuffled_size - base_size))

    rng = random.Random(5)
    dictionary = b"marmalade_zeppelin_quarantine"
    compressed_size = make_compressed_size_fn(dictionary, typical_bytes=512)
    words = dictionary.decode().split("_")
    secrets = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=length))
        for length in range(4, 24)
    ]
    identifiers = ["_".join(rng.choices(words, k=n_words)) for n_words in (1, 2, 3, 4)]
    cases = [
        (template, value)
        for template in ("auth = {}", "dbPass: '{}'", '"X-Session": "{}"')
        for value in secrets + identifiers
    ]
    actual = find_secret_spans(
        spark,
        [template.format(value) for template, value in cases],
        dictionary=dictionary,
        min_bytes=8,
    )
    assert actual == [
        [("novel", value)] * is_novel(template, value) for template, value in cases
    ]
    assert {value for spans in actual for _, value in spans} == {
        value for value in secrets if len(value) >= 8
    }


def test_dictionary_learns_identifiers_but_not_duplicated_secrets(spark):
    identifier_lines = [f"key({i}) marmalade, zeppelin, quarantine" for i in range(3)]
    dictionary = build_identifier_dictionary(
        create_documents_df(
            spark, list(enumerate(identifier_lines + ["auth: qwzjxkvbpfmgyh"] * 9))
        )
    )
    assert b"zeppelin" in dictionary and b"qwzj" not in dictionary
    texts = ["session_key = zeppelin_quarantine_marmalade"]
    assert find_secret_spans(spark, texts, dictionary=dictionary) == [[]]
    assert find_secret_spans(spark, texts, dictionary=b"") == [
        [("novel", "zeppelin_quarantine_marmalade")]
    ]


def test_dictionary_includes_all_identifiers_of_large_vocabulary(spark):
    word_expr = "translate(string(10000 + id DIV 3), '0123456789', 'ghijklmnop')"
    docs = spark.range(3 * 5000).selectExpr(
        "id AS doc_id", f"'key(' || id || ') ' || {word_expr} AS text"
    )
    assert build_identifier_dictionary(docs).count(b"_h") >= 5000


def test_finds_no_secrets_in_edge_case_rows_or_empty_input(odd, nothing):
    assert to_multiset(
        find_secrets(odd).selectExpr("doc_id", "size(spans)")
    ) == to_multiset((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)
    assert find_secrets(nothing).count() == 0


def test_report_includes_spans_at_end_of_very_long_text(spark, tmp_path):
    text = "é " * 1_000_000 + f"token={FAKE_HEX_SECRET} bearer Zk3Qx9VbT7mWp2LrY8cN"
    create_documents_df(spark, [(1, text), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pattern_spans = "assign:2000000:2000030,hex:2000006:2000030"
    assert sorted(queries.secret_spans(spark, str(tmp_path)).collect()) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},novel:2000038:2000058",
            1,
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), "", 0),
    ]
