"""Detect credentials in text using a high-recall regex and a random forest that filters out false positives.

The regex extracts long tokens, assigned values and private key blocks as candidates. The forest classifies each
candidate by its length, character class transitions, dictionary word coverage, document path and surrounding
words. The trees are compiled into one Spark SQL expression, so scanning and redaction run in the JVM in a single
pass over the texts.
"""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homestand.frames import persisted
from homestand.functions.sql import string_literal
from homestand.llm.grouping import seeded_sample
from homestand.operators.vocabulary import rank_tokens

_KEY_LABEL = r"[A-Z ]{0,30}PRIVATE KEY(?: BLOCK)?-----"
# Besides Base64, a key block may contain header lines, such as encryption metadata.
_PRIVATE_KEY = (
    rf"-----BEGIN {_KEY_LABEL}(?:[\w+/=\s\\:,.()]++|-(?!-))*+-----END {_KEY_LABEL}"
)
_QUOTED_VALUE = r"""(?<=[=:] ?["'])[^\s"']{6,}+(?=["'])"""
_BARE_VALUE = r"""(?<=[=:] ?)(?!/)(?=[^\s"'@,;&]{0,64}[0-9])[^\s"'@,;&]{8,}+"""
_PLAIN_WORD = r"[A-Za-z][a-z]*+(?![\w+/-])"
_LONG_TOKEN = rf"""(?=[\w+/-]{{16}})(?!{_PLAIN_WORD})[\w+/-]++(?:\.[\w+/-]{{8,}}+){{0,4}}+(?:==?+(?![\w"']))?"""
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?:{_PRIVATE_KEY}|{_QUOTED_VALUE}|{_BARE_VALUE}|{_LONG_TOKEN})"
)

# Context keywords that indicate a credential, a benign value or a placeholder.
CREDENTIAL_WORDS = "auth authorization bearer credential credentials key pass passwd password pwd secret token".split()
BENIGN_WORDS = "card checksum commit digest etag hash id md5 order revision serial sha sha1 sha256 uuid".split()
PLACEHOLDER_WORDS = "change changeme dummy example fake here insert placeholder redacted replace sample todo your".split()
# Prefixes of common credential formats.
_PROVIDER_PREFIX = r"^(?:A[KS]IA[A-Z0-9]{16}|AIza|gh[opsur]_|github_pat_|glpat-|[sr]k_live_|sk-|xox[abps]-|eyJ|-----BEGIN)"
_SAMPLE_PATH = r"(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|readme|samples?|specs?|tests?)(?![a-z])"
_CONFIG_PATH = r"(?<![a-z])(?:conf|config|credentials|deploy|env|ini|properties|secrets?|settings|ya?ml)(?![a-z])"

_CONTEXT_CHARS = 40
_SHORTEST_WORD, _LONGEST_WORD = 4, 12


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. Each tree is SQL over the feature array ``f`` that returns 1 for a secret, else 0."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, candidate: str, before: str, after: str, path: str) -> str:
        """Build SQL for the fraction of trees that classify a candidate as a secret."""
        features = _features(candidate, before, after, path, self.dictionary)
        return f"transform(array({features}), f -> ({' + '.join(self.trees)}) / {len(self.trees)})[0]"


def build_corpus_dictionary(docs: DataFrame, size: int = 20_000) -> list[str]:
    """Return the most frequent words of 4 to 12 letters in the corpus, lowercased. Ties are broken alphabetically."""
    pattern = rf"(?<!\p{{L}})\p{{L}}{{{_SHORTEST_WORD},{_LONGEST_WORD}}}+(?!\p{{L}})"
    words = docs.select(
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("word")
    )
    counts = words.groupBy(F.lower("word").alias("token")).agg(
        F.count("*").alias("term_count")
    )
    return [
        word
        for _, word in sorted(
            rank_tokens(counts, size).select("token_idx", "token").collect()
        )
    ]


def fit_secret_forest(
    findings: DataFrame,
    dictionary: Iterable[str],
    n_trees: int = 25,
    max_depth: int = 10,
    max_findings: int = 100_000,
    seed: int = 0,
) -> SecretForest:
    """Train a random forest on labelled findings ``(candidate, before, after, path, is_secret)``.

    Uses a seeded sample of at most ``max_findings`` rows, independent of partitioning. Findings without a label or
    a candidate are dropped, and ``ValueError`` is raised if none remain. Other nulls are treated as empty strings.
    """
    dictionary = tuple(
        sorted({*dictionary, *CREDENTIAL_WORDS, *BENIGN_WORDS, *PLACEHOLDER_WORDS})
    )
    columns = ["candidate", "before", "after", "path"]
    valid_findings = findings.select(*columns, "is_secret").filter(
        "candidate != '' AND is_secret IS NOT NULL"
    )
    sample = seeded_sample(valid_findings, max_findings, seed)
    features = array_to_vector(F.expr(_features(*columns, dictionary)))
    with persisted(
        sample.select(features.alias("features"), F.expr("double(is_secret) AS label"))
    ) as examples:
        if examples.isEmpty():
            raise ValueError("there are no labelled findings to train on")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=3, seed=seed
        )
        debug_string = classifier.fit(examples).toDebugString
    trees = re.split(r"^ *Tree \d+.*\n", debug_string, flags=re.MULTILINE)[1:]
    return SecretForest(
        tuple(_tree_to_sql(iter(tree.splitlines())) for tree in trees), dictionary
    )


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return one row per candidate in ``(doc_id, text)``, with its ``score`` and an ``is_secret`` flag.

    ``start`` (zero-based) and ``length`` are in code points. The candidate is returned only as a SHA-256
    ``fingerprint``, so the result is safe to store. Null and empty texts have no candidates, a null path is treated
    as empty, and duplicate rows are reported once.
    """
    scanned = _scan(
        docs.select("doc_id", "text", F.col(path_col).alias("path")), forest, "path"
    )
    explode_sql = """posexplode(transform(candidates, (candidate, i) -> struct(
        length(gaps[i]) AS gap, length(candidate) AS length, sha2(candidate, 256) AS fingerprint, scores[i] AS score
    )))"""
    candidates = scanned.selectExpr(
        "doc.doc_id", "xxhash64(doc.text, doc.path) AS version", explode_sql
    )
    end_offset = F.sum(F.expr("gap + length")).over(
        Window.partitionBy("doc_id", "version").orderBy("pos")
    )
    return (
        candidates.select("doc_id", "version", "pos", "col.*")
        .distinct()
        .select(
            "doc_id",
            (end_offset - F.col("length")).alias("start"),
            "length",
            "fingerprint",
            "score",
            (F.col("score") >= threshold).alias("is_secret"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, preserving all rows and columns. Requires no shuffle.

    The rest of the text is unchanged, and nulls are preserved.
    """
    masked = F.zip_with(
        "candidates",
        "scores",
        lambda value, score: F.when(score >= threshold, mask).otherwise(value),
    )
    pieces = F.zip_with(
        "gaps", masked, lambda gap, candidate: F.concat_ws("", gap, candidate)
    )
    text = F.when(F.size("gaps") > 0, F.array_join(pieces, "")).otherwise(
        F.col("doc.text")
    )
    return (
        _scan(docs, forest, path_col)
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _scan(docs: DataFrame, forest: SecretForest, path_col: str) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``candidates``, their ``scores`` and the surrounding ``gaps``."""
    # Include the previous candidate in the context: a long variable name may itself match as a candidate.
    before = f"concat_ws('', right(get(candidates, i - 1), {_CONTEXT_CHARS}), gaps[i])"
    score = forest.score("candidate", before, "gaps[i + 1]", "path")
    return (
        docs.select(
            F.struct("*").alias("doc"),
            F.col(path_col).alias("path"),
            F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0).alias(
                "candidates"
            ),
        )
        .withColumn(
            "gaps",
            F.when(F.size("candidates") > 0, F.split("doc.text", CANDIDATE_PATTERN)),
        )
        .withColumn(
            "scores", F.expr(f"transform(candidates, (candidate, i) -> {score})")
        )
    )


def _features(
    candidate: str, before: str, after: str, path: str, dictionary: Iterable[str]
) -> str:
    """Build SQL for a candidate's feature array."""

    def match_ratio(pattern: str) -> str:
        return f"1 - length(regexp_replace(c.value, {string_literal(pattern)}, '')) / length(c.value)"

    def matches(text: str, pattern: str) -> str:
        return f"double({text} RLIKE {string_literal(pattern)})"

    def follows_keyword(words: list[str]) -> str:
        return matches(
            "c.before", rf"(?:{'|'.join(words)})(?: is)?[^\p{{L}}\p{{N}}]{{1,5}}$"
        )

    def contains_keyword(text: str, words: list[str]) -> str:
        return matches(text, rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})")

    features = [
        "double(length(c.value))",
        match_ratio(
            r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])|[^a-zA-Z0-9](?=[a-zA-Z0-9])"
        ),
        match_ratio(r"[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^a-zA-Z0-9]"),
        match_ratio("[0-9a-fA-F]"),
        matches("c.value", _PROVIDER_PREFIX),
        f"{_dictionary_coverage_sql('lower(c.value)', dictionary)} / length(c.value)",
        matches("c.path", _SAMPLE_PATH),
        matches("c.path", _CONFIG_PATH),
        follows_keyword(CREDENTIAL_WORDS),
        follows_keyword(BENIGN_WORDS),
        contains_keyword("c.before", CREDENTIAL_WORDS),
        contains_keyword("concat(c.before, ' ', c.after)", PLACEHOLDER_WORDS),
        matches("c.before", r"""[=:] ?["']?$"""),
        matches("c.before", r"://[^\s/:]+:$") + " * double(startswith(c.after, '@'))",
    ]
    context_sql = f"""struct(
        {candidate} AS value,
        lower(right(coalesce({before}, ''), {_CONTEXT_CHARS})) AS before,
        lower(left(coalesce({after}, ''), {_CONTEXT_CHARS})) AS after,
        lower(coalesce(string({path}), '')) AS path)"""
    return f"transform(array({context_sql}), c -> array({', '.join(features)}))[0]"


def _dictionary_coverage_sql(text: str, dictionary: Iterable[str]) -> str:
    """Build SQL that counts the letters covered by dictionary words, using a constant hash table for lookups."""
    words = [word for word in dictionary if word.isalpha()]
    buckets = [[] for _ in range(len(words) // 4 + 1)]
    for word in words:
        buckets[zlib.crc32(word.encode()) % len(buckets)].append(word)
    table = f"from_json('{json.dumps(buckets, ensure_ascii=False, separators=(',', ':'))}', 'array<array<string>>')"
    longest_word_at = f"""array_max(transform(
        transform(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n -> substr(run, at, n)),
        word -> if(array_contains(buckets[int(crc32(word) % {len(buckets)})], word), length(word), 0)))"""
    run_coverage = f"""aggregate(
        transform(sequence(1, length(run)), at -> {longest_word_at}),
        struct(0 AS ahead, 0 AS covered),
        (so_far, n) -> struct(
            greatest(so_far.ahead - 1, n) AS ahead, so_far.covered + int(so_far.ahead > 1 OR n > 0) AS covered)
    ).covered"""
    run_pattern = string_literal(rf"\p{{L}}{{{_SHORTEST_WORD},64}}")
    coverage = f"aggregate(regexp_extract_all({text}, {run_pattern}, 0), 0, (total, run) -> total + {run_coverage})"
    # Bind the table once: Spark evaluates local rows before constant folding and would reparse it on every lookup.
    return f"transform(array({table}), buckets -> {coverage})[0]"


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree of MLlib's debug string to SQL. Each branch starts with an 'If' or 'Else' line."""
    line = next(lines)
    if leaf := re.search(r"Predict: (\d)", line):
        return leaf[1]
    feature, threshold = re.search(r"feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(f[{feature}] <= {threshold}D, {left_sql}, {_tree_to_sql(lines)})"
