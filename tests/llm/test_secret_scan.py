"""All credentials here are fake. They are generated from a hash or a seeded RNG and grant no access."""

import base64
import hashlib

import pytest
from pyspark.sql import functions as F

from homestand.llm.secret_examples import (
    generate_synthetic_findings,
    fit_synthetic_forest,
)
from homestand.llm.secret_scan import (
    build_corpus_dictionary,
    find_secrets,
    fit_secret_forest,
    redact_secrets,
)
from tests.llm.support import (
    assert_no_python_udfs,
    get_executed_plan,
    generate_text,
    table,
)
from tests.support import assert_rows_equal

_DOCS_SCHEMA = "doc_id bigint, text string, source string"
_FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)
_HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
_ALPHANUMERIC_TOKEN = base64.b64encode(
    hashlib.sha256(b"made up").digest(), b"Qz"
).decode()[:36]
_SECRETS = [
    ('é😀 token = "{}" and so on', _HEX_TOKEN),
    ("export SOME_SERVICE_SECRET_KEY={}\n", _ALPHANUMERIC_TOKEN),
    ("we pasted {} by mistake", f"ghp_{_ALPHANUMERIC_TOKEN}"),
    ("Authorization: Bearer {}", _ALPHANUMERIC_TOKEN),
    ("see db://admin:{}@host.test/db", "k9Tq2xLw7"),
    (
        "{}",
        f"-----BEGIN EC PRIVATE KEY-----\n{_ALPHANUMERIC_TOKEN}\n{_ALPHANUMERIC_TOKEN[::-1]}\n-----END EC PRIVATE KEY-----",
    ),
    (
        "{}\n",
        f"-----BEGIN RSA PRIVATE KEY-----\nDEK-Info: AES-128-CBC,00\n\n{_ALPHANUMERIC_TOKEN}\n-----END RSA PRIVATE KEY-----",
    ),
    (
        "so {}",
        f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1.0\n\n{_ALPHANUMERIC_TOKEN}\n-----END PGP PRIVATE KEY BLOCK-----",
    ),
]
_NON_SECRETS = [
    f"fixed in commit {_HEX_TOKEN} last week",
    'api_key = "YOUR_API_KEY_HERE"',
    'password = "xxxxxxxxxxxx"',
    "order 4000123412341234 was shipped",
    "call badefi_gohuka_lemino for more",
    f"a dump of {_HEX_TOKEN * 25_000} follows",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_synthetic_forest(table(spark, [(1, generate_text(0, 30_000))]))


def test_locates_and_redacts_secrets_but_preserves_non_secrets(spark, forest):
    secrets = [
        *_SECRETS,
        (generate_text(1, 100_000) + ' secret: "{}"', _HEX_TOKEN),
        ("token={0} or token={0}", _HEX_TOKEN),
    ]
    secret_rows = [
        (n, template.format(value), None) for n, (template, value) in enumerate(secrets)
    ]
    pathological_texts = [
        "a." * 50_000,
        "-----BEGIN PRIVATE KEY-----" + " a-b" * 50_000,
    ]
    clean_rows = [
        (100 + n, text, "web")
        for n, text in enumerate([*_NON_SECRETS, None, "", *pathological_texts])
    ]
    docs_df = table(
        spark, [*secret_rows, *secret_rows, *clean_rows], _DOCS_SCHEMA
    ).selectExpr("*", "1 AS gaps", "2 AS doc", "3 AS path")

    findings_df = find_secrets(docs_df, forest)
    findings = findings_df.collect()
    detected = [
        (row.doc_id, secret_rows[row.doc_id][1][row.start :][: row.length])
        for row in findings
        if row.is_secret
    ]
    assert_rows_equal(
        detected,
        [
            *((n, value) for n, (_, value) in enumerate(secrets)),
            (len(secrets) - 1, _HEX_TOKEN),
        ],
    )
    assert {row.doc_id for row in findings if row.doc_id >= 100} == set(
        range(100, 100 + len(_NON_SECRETS))
    )

    redacted_df = redact_secrets(docs_df, forest)
    expected_redacted = [
        (n, template.format("[REDACTED]"), None)
        for n, (template, _) in enumerate(secrets)
    ]
    assert_rows_equal(
        redacted_df,
        [
            (*row, 1, 2, 3)
            for row in [*expected_redacted, *expected_redacted, *clean_rows]
        ],
    )
    assert "Exchange" not in get_executed_plan(redacted_df)
    assert_no_python_udfs(findings_df)
    assert_no_python_udfs(redacted_df)
    assert find_secrets(docs_df.limit(0), forest).collect() == []


def test_forest_is_accurate_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(
        spark, forest.dictionary, n_findings=1000, seed=99
    )
    is_correct_expr = (
        f"({forest.score('candidate', 'before', 'after', 'path')} >= 0.5) = is_secret"
    )
    assert held_out_df.agg(F.avg(F.expr(f"int({is_correct_expr})"))).first()[0] > 0.97


def test_forest_learns_path_and_dictionary_features_from_labelled_findings(spark):
    cases = [
        ("Applepearplumfigs", "src/a.py", False),
        ("Qwzrxkvbnmplhgtfd", "src/a.py", True),
    ]
    cases += [
        ("Qwzrxkvbnmplhgtfd", "tests/a.py", False),
        ("Aqqlxpxzrplvmfkgs", "src/a.py", True),
    ]
    findings = [
        (value, "key=", None, path, label) for value, path, label in cases
    ] * 20 + [(None,) * 5]
    trained_forest = fit_secret_forest(
        table(spark, findings, _FINDINGS_SCHEMA),
        ["apple", "pear", "plum", "figs"],
        n_trees=15,
    )
    docs_df = table(
        spark,
        [(n, f'key="{value}"', path) for n, (value, path, _) in enumerate(cases)],
        _DOCS_SCHEMA,
    )
    assert_rows_equal(
        find_secrets(docs_df, trained_forest).select("doc_id", "is_secret"),
        [(n, c[2]) for n, c in enumerate(cases)],
    )
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_forest(table(spark, [], _FINDINGS_SCHEMA), [])


def test_dictionary_contains_most_frequent_corpus_words(spark):
    docs_df = table(
        spark,
        [
            (1, "Zebra zebra été ÉTÉS étés, of apple mango incomprehensibilities"),
            (2, None),
        ],
    )
    assert build_corpus_dictionary(docs_df, 3) == ["zebra", "étés", "apple"]
    assert build_corpus_dictionary(docs_df.limit(0)) == []
