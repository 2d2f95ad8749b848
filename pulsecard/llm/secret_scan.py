"""Credential detection and redaction.

Regular expressions generate candidate secrets: known token formats, assigned values, passwords in
URLs and long opaque strings. Most candidates are hashes, identifiers or placeholders. A random
forest trained on labelled findings filters out these false positives using length, character
transitions, dictionary coverage, file path and surrounding words. Inference is a single scan in the
JVM with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    concat_ws,
    desc,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
)

from pulsecard.llm.expressions import words_pattern
from pulsecard.llm.rows import deterministic_sample, text_of
from pulsecard.llm.spans import (
    SpanGenerator,
    drop_nested_spans,
    find_candidate_spans,
    redact_spans,
)
from pulsecard.llm.trees import to_feature_vectors, score_spans, tree_sql
from pulsecard.sources.scratch import temporary_tables

MAX_TRAINING_ROWS = 200_000

# Published key and token formats of common providers.
KNOWN_TOKEN_PATTERNS = (
    r"A[KS]IA[A-Z0-9]{16}",
    r"AIza[\w-]{35}",
    r"gh[pousr]_\w{30,}+",
    r"github_pat_\w{22,}+",
    r"glpat-[\w-]{20,}+",
    r"xox[abprs]-[\w-]{10,}+",
    r"[sr]k_(?:live|test)_\w{16,}+",
    r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
)

# Words commonly found in identifiers and placeholders.
BASE_DICTIONARY = tuple("""
    abstract access account admin all and api app application ation auth base build cache change
    character class client code config connection context data default demo dummy enter env
    environ error example factory fake false field file for from get handler header here hidden
    host index insert inter internal item key list local login main manager name national new none
    not null number object optional pass password path placeholder private process public redacted
    replace request required response sample secret self server service session set settings
    string system test text the this time timeout todo token true type user value with word your
    """.split())

# Context keywords that indicate a secret, and those that indicate a non-secret opaque value.
SECRET_KEYWORDS = (
    "password passwd pwd passphrase secret token key apikey auth bearer credentials?"
)
NON_SECRET_KEYWORDS = (
    "commit sha md hash digest checksum etag rev id uuid version public cache example"
    " primary foreign unique sort partition"
)

_PEM_BOUNDARY_TEMPLATE = "-----{}[A-Z ]{{1,20}}PRIVATE KEY(?: BLOCK)?-----"
_PEM_BODY_PATTERN = r"(?:\s*+[A-Z][\w-]*+: [^\n\\]*+)*+[\w+/=\s\\]*+"

# Matches "=>", "=", or a ":" that is not part of a URL.
_ASSIGNMENT_OPERATOR_PATTERN = (
    r"""[:=](?!//)(?<!://[^\s:/@]{0,64}:)[=>]?+[ \t]{0,8}+["']?+"""
)
_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=")[^\s"]{6,}+(?=")|(?<=')[^\s']{6,}+(?=')|[^\s"'`,;<>()\[\]]{6,}+"""
)

# A secret's name in a config setting, CLI option, XML element or sentence. The value may contain
# any symbol. It ends at its closing quote or tag, or else at the end of the word or setting.
_SECRET_NAME_PATTERN = "(?i:pass(?:w(?:or)?d|phrase)|pwd|secret|token|api[_-]?key)"
_SECRET_PREFIX_PATTERN = (
    rf"""{_SECRET_NAME_PATTERN}(?:["']?+[ \t]{{0,8}}+{_ASSIGNMENT_OPERATOR_PATTERN}|>| is ["']?+)"""
    rf"""|--(?:[a-z]{{1,12}}-)?{_SECRET_NAME_PATTERN} ["']?+"""
)
_SECRET_VALUE_PATTERN = "|".join(
    [
        *(rf"(?<={quote})(?:[^{quote}\\\n]|\\.){{6,}}+(?={quote})" for quote in "\"'"),
        r"(?<=>)[^<\n]{6,}+(?=</)",
        r"""(?:(?![;&]\w++=|[.,;)\]}]{1,8}+(?:\s|\z))[^\s"'`]){6,}+""",
    ]
)

# Matches a variable reference, template placeholder, function call or subscript lookup.
_PLACEHOLDER_PATTERN = (
    r"\A(?:[$%<{]{1,2}[A-Za-z_.]++[>}%]*+|[a-z_.]++[(\[][a-z_,]*+[)\]]?)\z"
)

SECRET_GENERATORS = (
    SpanGenerator(
        "private_key",
        f"{_PEM_BOUNDARY_TEMPLATE.format('BEGIN')}{_PEM_BODY_PATTERN}(?:{_PEM_BOUNDARY_TEMPLATE.format('END')})?",
    ),
    SpanGenerator(
        "api_key", "|".join(KNOWN_TOKEN_PATTERNS), needs="[-_]|A[KS]IA|AIza|eyJ"
    ),
    SpanGenerator("password", r"[^\s@/]{3,}+(?=@)", lead=r"://[^\s:/@]*+:"),
    SpanGenerator("secret", _SECRET_VALUE_PATTERN, lead=_SECRET_PREFIX_PATTERN),
    SpanGenerator("secret", _ASSIGNED_VALUE_PATTERN, lead=_ASSIGNMENT_OPERATOR_PATTERN),
    SpanGenerator("token", r"(?<![\w+/-])(?!.[a-z]*+(?![\w+/-]))[\w+/-]{20,}+={0,2}"),
)


@dataclass(frozen=True)
class SecretModel:
    """A trained forest as SQL for the fraction of trees voting "secret", plus its dictionary."""

    score_sql: str
    dictionary: Sequence[str]


def common_words(
    docs: DataFrame, size: int = 500, *, text: str = "text"
) -> tuple[str, ...]:
    """Return :data:`BASE_DICTIONARY` plus the top ``size`` words by document frequency."""
    words = regexp_extract_all(text_of(text), lit(r"\b[a-z]{3,20}\b"), 0)
    counts = (
        docs.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    top_words = counts.orderBy(desc("count"), "word").take(size)
    return tuple(sorted({*BASE_DICTIONARY, *(row.word for row in top_words)}))


def train(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = BASE_DICTIONARY,
    max_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 21,
    max_depth: int = 9,
) -> SecretModel:
    """Train on labelled findings: ``text``, ``path``, ``start``, ``end`` and ``is_secret``.

    A negative finding labels every overlapping candidate. A positive finding labels only the
    candidate with the largest overlap, since fragments of a secret look like any opaque string.
    Findings with a null offset or label are dropped, and at most ``max_rows`` candidates are
    sampled by hash. If there are no training examples, the model accepts every candidate.

    Args:
        dictionary: Lowercase alphabetic words, such as the output of :func:`common_words`.
    """

    def overlap(span: Column) -> Column:
        return least(span["end"], col("end")) - greatest(span["start"], col("start"))

    overlapping = F.filter(
        _candidates("text", "path", dictionary), lambda span: overlap(span) > 0
    )
    spans = array_sort(
        overlapping, lambda left, right: (overlap(right) - overlap(left)).cast("int")
    )
    label = col("is_secret").cast("int").alias("label")
    features = F.filter(spans, lambda span, index: (label == 0) | (index == 0))[
        "features"
    ]
    valid_findings = findings.dropna(subset=["start", "end"])
    labelled = valid_findings.select(explode(features).alias("features"), label)
    with temporary_tables(findings.sparkSession, "findings") as materialize_temp:
        sample = materialize_temp(deterministic_sample(labelled.dropna(), max_rows))
        if sample.isEmpty():
            return SecretModel("1D", dictionary)
        forest = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=0
        )
        votes_sql = " + ".join(
            map(tree_sql, forest.fit(to_feature_vectors(sample)).trees)
        )
    return SecretModel(f"({votes_sql}) / {num_trees}", dictionary)


def with_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    min_score: float = 0.5,
    text: str = "text",
    path: str | None = None,
    output: str = "secrets",
) -> DataFrame:
    """Add an ``output`` array of spans (kind, start, end, certain, score), sorted by position.

    Spans do not include the secret values. Nested spans are dropped; for identical ranges, the
    earlier generator takes precedence. Null and empty texts have no spans, a null or missing path
    is treated as empty, and texts are never truncated. Every row is preserved and scored
    independently. An existing ``output`` column is overwritten, and empty input gives empty output.
    """
    accepted = F.filter(
        score_spans(output, model.score_sql), lambda span: span["score"] >= min_score
    )
    candidates_df = docs.withColumn(output, _candidates(text, path, model.dictionary))
    return candidates_df.withColumn(output, drop_nested_spans(accepted))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    text: str = "text",
    path: str | None = None,
    length: str | None = None,
) -> DataFrame:
    """Replace secrets with tags such as ``[API_KEY]``, preserving rows, columns and null texts.

    Args:
        length: Name of a character count column to update after redaction.
    """
    return redact_spans(
        partial(with_secrets, docs, model, text=text, path=path), text, length
    )


def _candidates(text: str, path: str | None, dictionary: Sequence[str]) -> Column:
    file_path = lower(text_of(path)) if path else lit("")
    dictionary_pattern = "|".join(sorted(dictionary, key=len, reverse=True))
    transitions: dict[str, set[str]] = {}
    for first, second in (pair for word in dictionary for pair in pairwise(word)):
        transitions.setdefault(first, set()).add(second)
    bigram_pattern = "|".join(
        f"{char}(?=[{''.join(sorted(next_chars))}])"
        for char, next_chars in transitions.items()
    )
    secret_keyword_pattern = (
        f"(?:{words_pattern(SECRET_KEYWORDS)}|{_SECRET_NAME_PATTERN})"
    )

    def extract_features(span: Column) -> list[Column]:
        value = span["value"]
        before = span["before"]
        length = F.length(span["value"])
        lower_value = lower(value)
        return [
            *(
                span["kind"] == kind
                for kind in dict.fromkeys(gen.kind for gen in SECRET_GENERATORS)
            ),
            length,
            F.size(array_distinct(split(value, ""))),
            regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / length,
            regexp_count(value, lit(r"(.)(?=\1)")) / length,
            regexp_count(lower_value, lit(bigram_pattern)) / length,
            regexp_count(value, lit("[0-9]")) / length,
            1 - F.length(regexp_replace(lower_value, dictionary_pattern, "")) / length,
            regexp_count(value, lit("[a-z_. ]")) / length,
            value.rlike(_PLACEHOLDER_PATTERN),
            file_path.rlike(
                words_pattern("tests? docs? examples? samples? fixtures? readme")
            ),
            file_path.rlike(
                words_pattern("env config settings deploy credentials secrets?")
            ),
            before.rlike(secret_keyword_pattern + r"(?: is)?[^a-z]{0,6}\z"),
            before.rlike(
                words_pattern(NON_SECRET_KEYWORDS) + r"(?:[ _]?key)?[^a-z]{0,8}\z"
            ),
            concat_ws(" ", before, span["after"]).rlike(words_pattern(SECRET_KEYWORDS)),
        ]

    return find_candidate_spans(text_of(text), SECRET_GENERATORS, extract_features)
