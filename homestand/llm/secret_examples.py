"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings from a real corpus exist.

All values come from a seeded generator and mimic common credentials or false positives. None is a real secret.
"""

import json
import random
import string
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestand.llm.secret_scan import (
    CREDENTIAL_WORDS,
    BENIGN_WORDS,
    PLACEHOLDER_WORDS,
    SecretForest,
    build_corpus_dictionary,
    fit_secret_forest,
)

_FINDINGS_TYPE = "array<struct<candidate: string, before: string, after: string, path: string, is_secret: boolean>>"
_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits
_BASE64 = _BASE62 + "+/"
# Assignment formats as (separator between name and value, suffix after the value).
_ASSIGNMENTS = [
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
    ("=", ""),
    (" = ", ""),
    (": ", ""),
    (" ", ""),
    (" is ", ""),
]
_CONFIG_PATHS = ["app/.env", "config/settings.yml", "deploy/service.properties"]
_SAMPLE_PATHS = ["docs/setup.md", "examples/client.py", "tests/fixtures.json"]
_OTHER_PATHS = ["", "forum", "src/main.py", "web"]


def fit_synthetic_forest(docs: DataFrame) -> SecretForest:
    """Train a forest on synthetic findings and the full corpus dictionary, for corpora with no reviewed findings."""
    dictionary = build_corpus_dictionary(docs)
    return fit_secret_forest(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    n_findings: int = 4000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``(candidate, before, after, path, is_secret)`` rows, using corpus words for context and names.

    Values in a provider-specific format are labelled secret in any context. Other random values and passwords are
    secret only in a credential context. Placeholders, identifiers, paths and plain numbers are never secret.
    """
    generator = _FindingGenerator(random.Random(seed), list(dictionary) or BENIGN_WORDS)
    findings_json = json.dumps([generator.finding() for _ in range(n_findings)])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(findings_json), _FINDINGS_TYPE))
    )


class _FindingGenerator:
    def __init__(self, rng: random.Random, words: list[str]):
        self._draws, self._words = rng, words

    def finding(self) -> dict:
        make_value, make_context, is_secret = self._draws.choice(
            [
                (self._issued, self._as_credential, True),
                (self._issued, self._in_prose, True),
                (self._opaque, self._as_credential, True),
                (self._opaque, self._as_credential, True),
                (self._password, self._as_credential, True),
                (self._password, self._in_address, True),
                (self._opaque, self._in_address, True),
                (self._opaque, self._as_harmless, False),
                (self._opaque, self._in_prose, False),
                (self._placeholder, self._as_credential, False),
                (self._placeholder, self._as_credential, False),
                (self._placeholder, self._in_address, False),
                (self._identifier, self._as_credential, False),
                (self._identifier, self._as_harmless, False),
                (self._identifier, self._in_prose, False),
                (self._number, self._as_harmless, False),
                (self._number, self._in_prose, False),
            ]
        )
        before, after = make_context()
        likely_paths = _CONFIG_PATHS if is_secret else _SAMPLE_PATHS
        hint = (
            self._draws.choice(PLACEHOLDER_WORDS)
            if self._draws.random() < (0.02 if is_secret else 0.15)
            else ""
        )
        return {
            "candidate": make_value(),
            "before": f"{self._phrase(' ', 4)} {before}",
            "after": f"{after} {hint} {self._phrase(' ', 2)}",
            "path": self._draws.choice(
                3 * _OTHER_PATHS + _CONFIG_PATHS + _SAMPLE_PATHS + likely_paths
            ),
            "is_secret": is_secret,
        }

    def _random(self, alphabet: str, *lengths: int) -> str:
        return "".join(self._draws.choices(alphabet, k=self._draws.choice(lengths)))

    def _phrase(self, separator: str, n_words: int) -> str:
        return separator.join(self._draws.choices(self._words, k=n_words))

    def _issued(self) -> str:
        prefix, alphabet, lengths, suffix = self._draws.choice(
            [
                ("AKIA", string.ascii_uppercase + "234567", [16], ""),
                ("AIza", _BASE62 + "_-", [35], ""),
                ("ghp_", _BASE62, [36], ""),
                ("sk_live_", _BASE62, [24, 32], ""),
                ("sk-", _BASE62, [32, 48], ""),
                (f"xoxb-{self._random(string.digits, 11, 12)}-", _BASE62, [24], ""),
                (
                    f"eyJ{self._random(_BASE62, 33)}.eyJ{self._random(_BASE62, 40, 90)}.",
                    _BASE62 + "_-",
                    [43],
                    "",
                ),
                (
                    "-----BEGIN PRIVATE KEY-----\n",
                    _BASE64,
                    [64, 128, 400],
                    "\n-----END PRIVATE KEY-----",
                ),
            ]
        )
        return prefix + self._random(alphabet, *lengths) + suffix

    def _opaque(self) -> str:
        return self._draws.choice(
            [
                self._random(_HEX, 32, 40, 64),
                self._random(_HEX, *range(16, 65)),
                self._random(_BASE62, *range(16, 65)),
                self._random(_BASE64, 22, 40, 43, 86) + self._random("=", 0, 1, 2),
                str(uuid.UUID(int=self._draws.getrandbits(128), version=4)),
            ]
        )

    def _password(self) -> str:
        stem = self._draws.choice(
            [
                self._random(_BASE62 + "!#$%*", *range(7, 18)),
                self._phrase("", 1).title(),
            ]
        )
        return stem + self._random(string.digits, 1, 2, 4) + self._random("!#$%*", 0, 1)

    def _placeholder(self) -> str:
        name = self._draws.choice(CREDENTIAL_WORDS)
        hint = self._draws.choice(PLACEHOLDER_WORDS)
        mask = self._draws.choice("xX0*") * self._draws.randint(8, 40)
        variants = [
            f"your_{name}_here",
            f"<{hint}-{name}>",
            f"${{{hint}_{name}}}",
            f"[{hint}]",
            hint + name,
            mask,
        ]
        return (
            self._recase(self._draws.choice(variants))
            if self._draws.random() < 0.9
            else f"ghp_{mask}"
        )

    def _identifier(self) -> str:
        phrase = self._recase(self._phrase(" ", self._draws.randint(2, 5)))
        return phrase.replace(" ", self._draws.choice(["", *"_-/."]))

    def _number(self) -> str:
        groups = [
            self._random(string.digits, 2, 4, 4, 6)
            for _ in range(self._draws.randint(3, 6))
        ]
        return self._draws.choice(["", "", "-", ".", ":"]).join(groups)

    def _recase(self, text: str) -> str:
        return self._draws.choice([str.lower, str.upper, str.title])(text)

    def _assigned(self, names: list[str]) -> tuple[str, str]:
        prefix = self._draws.choice(["", "", "api_", f"{self._phrase('', 1)}_"])
        separator, suffix = self._draws.choice(_ASSIGNMENTS)
        return prefix + self._draws.choice(names) + separator, suffix

    def _as_credential(self) -> tuple[str, str]:
        return self._assigned(CREDENTIAL_WORDS)

    def _as_harmless(self) -> tuple[str, str]:
        return self._assigned(
            self._draws.choice([BENIGN_WORDS, BENIGN_WORDS, self._words])
        )

    def _in_address(self) -> tuple[str, str]:
        return f"https://{self._phrase('', 1)}:", f"@{self._phrase('.', 2)}"

    def _in_prose(self) -> tuple[str, str]:
        return "", ""
