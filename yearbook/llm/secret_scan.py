"""Secret detection: high-recall regexes find candidates, and a random forest filters out false positives.

The scan uses only Spark SQL expressions, so no text passes through Python.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.forest import Forest

# Prefixes that can precede a value: an assignment, a command-line option, or a credential keyword.
_ASSIGNMENT_PREFIX = (
    r"(?::=|=>|[=:])[ \t]*+|--[A-Za-z][\w-]{0,40}+[ \t]++"
    r"|[PpSsTt](?i:assword|asswd|assphrase|wd|ecret|oken)[ \t]++(?:is[ \t]++)?+(?![=:])"
)
# Don't match a whole URL as the value if it contains a password.
_NO_LOGIN_URL = r"(?!//|[\w+.:-]{1,40}//[^\s/@]{1,300}+@)"
_QUOTED = rf"""["']{_NO_LOGIN_URL}[^\s"']{{6,}}+(?=["'](?![ \t]*+[=:]))"""
# Candidate credentials: a private key, a password in a URL, an assigned or quoted value, the content of an XML
# element, or any long token.
_CANDIDATE = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r""":[^\s/"']{6,256}(?=@)""",
        rf"""(?>{_ASSIGNMENT_PREFIX})(?:{_QUOTED}|["']?+{_NO_LOGIN_URL}(?!--)[^\s"'`,;<>()]{{6,}}+)""",
        rf"""(?=["'])(?<![^\s(,\[]){_QUOTED}""",
        rf">{_NO_LOGIN_URL}[^\s<>]{{6,}}+(?=</)",
        r"[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{8,}+){0,4}(?:==?+(?![\"']?[^\s\"',;<)}\]]))?",
    ]
)
# The part of a match that precedes the value.
_CANDIDATE_PREFIX = rf"""^(?:>|(?>{_ASSIGNMENT_PREFIX})?["']?)"""
# The "//user:" immediately before the password in a URL.
_URL_USER = r"//[^\s/:@]*:$"
_CONTEXT_CHARS = 40

# Words commonly used in placeholders and identifiers.
DICTIONARY = tuple(
    """access account admin api application auth build cache change client code config connection content data
    default demo dummy enter env error example factory fake false file get handler here host index insert internal
    key local manager message name none null password path placeholder private public read redacted replace request
    response sample secret server service session set string test the this todo token true type update user value
    with your""".split()
)
# Public prefixes of well-known credential types.
_ISSUER_PREFIXES = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|xox[abps]-|[rs]k_live_|eyJ|-----BEGIN)"
# Keywords in a candidate's context or path that make it more or less likely to be a secret.
_CONTEXT_KEYWORDS = {
    "credential": "auth(orization)?|bearer|credentials?|identified|(api)?key|pass(phrase|wd|word)?|pwd|secret|token",
    "identifier": "build|checksum|commit|digest|etag|hash|id|integrity|md|rev|revision|sha|uuid|version",
}
_PLACEHOLDER_WORDS = "dummy|example|fake|placeholder|redacted|sample"
_PATH_WORDS = {
    "illustrative": "docs?|examples?|fixtures?|lock|mocks?|readme|samples?|spec|tests?|vendor",
    "operational": "conf|config|credentials|deploy|env|prod|production|secrets?|settings",
}


def find_candidates(documents: DataFrame) -> DataFrame:
    """Extract all candidate secrets from ``documents`` (doc_id, text, path).

    Returns doc_id, path, start, value, before and after. ``start`` is a zero-based character offset, and the last
    two columns hold the context around the value.
    """
    # Split on the matches to get the gaps between them. Offsets are a running total of gap and match lengths.
    segments = F.arrays_zip(
        F.split("text", _CANDIDATE).alias("gap"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("found"),
    )
    segments_df = documents.filter(F.col("text").rlike(_CANDIDATE)).select(
        "doc_id",
        "path",
        F.inline(
            F.array(
                F.struct(F.xxhash64("text").alias("version"), segments.alias("pieces"))
            )
        ),
    )
    key_columns = ["doc_id", "path", "version"]
    gap = F.col("piece.gap")
    matched_text = F.col("piece.found")
    prefix = F.regexp_extract(matched_text, _CANDIDATE_PREFIX, 0)
    matches_df = segments_df.select(
        *key_columns, F.posexplode("pieces").alias("place", "piece")
    ).select(
        *key_columns,
        "place",
        (F.length(gap) + F.length(matched_text)).alias("advance"),
        F.substr(matched_text, F.length(prefix) + 1).alias("value"),
        F.concat(F.right(gap, F.lit(_CONTEXT_CHARS)), prefix).alias("before"),
        F.left(gap, F.lit(_CONTEXT_CHARS)).alias("opening"),
    )
    window = Window.partitionBy(*key_columns).orderBy("place")
    start = F.sum("advance").over(window) - F.length("value")
    candidates_df = matches_df.distinct().withColumns(
        {"start": start, "after": F.lead("opening").over(window)}
    )
    return candidates_df.filter(F.col("value").isNotNull()).select(
        "doc_id", "path", "start", "value", "before", "after"
    )


def fit_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_examples: int = 50_000,
) -> Forest:
    """Train the false-positive filter on up to ``max_examples`` candidates labelled with the boolean ``is_secret``.

    Rows without a label or a value are ignored. If no rows remain, the filter removes nothing.
    """
    labelled_df = findings.filter("is_secret IS NOT NULL AND value != ''")
    training_df = labelled_df.select(
        "value",
        _build_features(dictionary).alias("features"),
        F.col("is_secret").alias("label"),
    )
    return Forest.fit(training_df, max_examples=max_examples)


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    dictionary: Sequence[str] = DICTIONARY,
) -> DataFrame:
    """Scan ``documents`` (doc_id, text, path) for candidates that the forest scores at or above ``threshold``.

    Returns doc_id, path, start, length, hint (the first quarter, at most four characters) and score, but never
    the secret itself. ``dictionary`` must be the one that the forest was fitted with.

    Texts of any length are scanned in full; null and empty texts have no findings. A null path matches no path
    keywords, and a null doc_id is passed through. Duplicate rows are reported once. Other columns are ignored,
    and empty input returns no rows.
    """
    score = F.explode(F.array(forest.probability(_build_features(dictionary))))
    length = F.length("value")
    hint = F.left("value", F.least(F.lit(4), (length / 4).cast("int")))
    scored_df = find_candidates(documents).select(
        "doc_id",
        "path",
        "start",
        length.alias("length"),
        hint.alias("hint"),
        score.alias("score"),
    )
    return scored_df.filter(F.col("score") >= threshold)


def _build_features(dictionary: Sequence[str]) -> Column:
    value, length = F.col("value"), F.length("value")
    # A URL's "//user:" prefix is as strong a signal as the keyword "password".
    left_context = F.regexp_replace("before", _URL_USER, " password ")
    before, after, path = map(_normalize_words, (left_context, "after", "path"))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(value, pattern, "")) / length

    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    features = [
        length,
        # Rates of character class transitions and of consecutive repeated characters.
        (F.regexp_count(value, F.lit("[a-z]++|[A-Z]++|[0-9]++|[^a-zA-Z0-9]++")) - 1)
        / length,
        match_ratio(r"(.)(?=\1)"),
        *map(
            match_ratio, ("[0-9]", "[A-Z]", "[^a-zA-Z0-9]", f"(?i){dictionary_pattern}")
        ),
        value.rlike(_ISSUER_PREFIXES),
        *(path.rlike(f" (?:{words}) ") for words in _PATH_WORDS.values()),
        *(
            before.rlike(f" (?:{words}) +(?:[a-z]+ +)?$")
            for words in _CONTEXT_KEYWORDS.values()
        ),
        F.concat(before, after).rlike(f" (?:{_PLACEHOLDER_WORDS}) "),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _normalize_words(text: Column | str) -> Column:
    """Normalize a column to lowercase words with spaces around each, also splitting camelCase."""
    spaced = F.regexp_replace(
        F.coalesce(text, F.lit("")), "[^A-Za-z]+|(?<=[a-z])(?=[A-Z])", " "
    )
    return F.concat(F.lit(" "), F.lower(spaced), F.lit(" "))
