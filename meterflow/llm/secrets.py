"""Detect and redact secrets in text using known patterns and randomness tests.

Uses only built-in DataFrame functions. Text is scanned within its input partition, and only the
matches are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.frames import (
    select_id_and_text,
    row_key,
    stored,
    row_struct,
    unpack_with_text,
)
from meterflow.llm.randomness import filter_random_tokens


class SecretPattern(NamedTuple):
    """A regex whose capture `group` ends the match and holds a secret of at least `min_length`."""

    pattern: str
    group: int = 0
    min_length: int = 0


# Known secret patterns. Spans with the same start offset are reported in this order.
KNOWN_PATTERNS = {
    "assign": SecretPattern(
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM = "random"
_SECRET_TYPES = [*KNOWN_PATTERNS, RANDOM]
_ENCODED_CHAR_CLASS = "[A-Za-z0-9+/_-]"


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return each row's doc_id and secret spans (kind, start, end), sorted by start, then kind.

    Offsets are in code points, end exclusive. Known patterns are always reported and span the full
    match, so an assignment includes its variable name. In addition, every run of at least
    `min_token_length` encoding characters is tested and reported as `random` unless the tests
    reject it; see `randomness`. Spans of different kinds may overlap.

    Null or empty text has no spans. Long texts are not truncated. Null and duplicate ids pass
    through, each row with the spans of its own text. Duplicate tokens are tested once. Other
    columns are ignored. Empty input returns an empty DataFrame.
    """
    span = F.struct("start", "form", "end")
    spans = _find_secret_spans(docs, min_token_length, false_discovery_rate)
    spans = spans.groupBy("row_key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )

    def label_span(span: Column) -> Column:
        secret_type = F.lit(_SECRET_TYPES)[span["form"]].alias("kind")
        return F.struct(
            secret_type, span["start"].alias("start"), span["end"].alias("end")
        )

    joined = (
        select_id_and_text(docs)
        .select("doc_id", row_key())
        .join(stored(spans), "row_key", "left")
    )
    return joined.select(
        "doc_id", F.transform(F.coalesce("spans", F.array()), label_span).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mark: str = "[SECRET]",
    min_token_length: int = 20,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Replace the secrets detected by `find_secrets` with `mark`, preserving all rows and columns.

    For assignments, only the value is redacted. Overlapping or adjacent secrets are merged into one
    redaction. n_chars, if present, is updated for redacted texts. All other texts, including nulls,
    are unchanged.
    """
    window = Window.partitionBy("row_key").orderBy("start", "form")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = F.col("reached").isNull() | (F.col("reached") < F.col("start"))
    clean_range = F.when(
        starts_new_span, F.array(F.coalesce("reached", F.lit(0)), "start")
    )
    redactions = (
        _find_secret_spans(docs, min_token_length, false_discovery_rate)
        .withColumn("start", F.col("secret_start"))
        .withColumn("reached", prev_max_end)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_list(clean_range)).alias("clean"),
            F.max("end").alias("last_end"),
        )
    )
    joined = docs.select(row_struct(), row_key()).join(
        stored(redactions), "row_key", "left"
    )

    text = F.col("row.text")
    clean_ranges = F.array_append("clean", F.array("last_end", F.length(text)))
    parts = F.transform(
        clean_ranges, lambda span: text.substr(span[0] + 1, span[1] - span[0])
    )
    return unpack_with_text(joined, F.coalesce(F.array_join(parts, mark), text))


def _find_secret_spans(
    docs: DataFrame, min_token_length: int, false_discovery_rate: float
) -> DataFrame:
    """Return each secret's row_key, form (index into `_SECRET_TYPES`), start, secret_start and end."""
    patterns = [
        *KNOWN_PATTERNS.values(),
        SecretPattern(
            f"(?<!{_ENCODED_CHAR_CLASS}){_ENCODED_CHAR_CLASS}{{{min_token_length},}}"
        ),
    ]
    matches = stored(_find_matches(select_id_and_text(docs), patterns))
    is_candidate = F.col("form") == _SECRET_TYPES.index(RANDOM)
    random_tokens = filter_random_tokens(
        matches.filter(is_candidate).select("token"), false_discovery_rate
    )
    random_matches = matches.filter(is_candidate).join(
        stored(random_tokens.select("token")), "token", "semi"
    )
    return matches.filter(~is_candidate).unionByName(random_matches).drop("token")


def _find_matches(texts: DataFrame, patterns: list[SecretPattern]) -> DataFrame:
    """Return row_key, form, start, secret_start, end and token for each pattern's leftmost matches.

    Spark's regex extraction does not return offsets, so they are computed by splitting the text on
    the pattern and taking a cumulative sum of the gap and match lengths.
    """

    def extract_matches(spec: SecretPattern) -> Column:
        pattern = F.lit(spec.pattern)
        matches = F.arrays_zip(
            F.regexp_extract_all("text", pattern, spec.group).alias("token"),
            F.regexp_extract_all("text", pattern, 0).alias("whole"),
            F.split("text", spec.pattern).alias("gap"),
        )
        return F.when(F.col("text").rlike(spec.pattern), matches)

    match_length = F.length("match.whole")
    offset_delta = (F.length("match.gap") + match_length).alias("advance")
    end = F.sum("advance").over(Window.partitionBy("row_key", "form").orderBy("number"))
    min_length = F.lit([spec.min_length for spec in patterns])[F.col("form")]
    return (
        texts.select(row_key(), F.array(*map(extract_matches, patterns)).alias("scans"))
        .select("row_key", F.posexplode_outer("scans").alias("form", "matches"))
        .select("row_key", "form", F.posexplode("matches").alias("number", "match"))
        .select(
            "row_key",
            "form",
            "number",
            "match.token",
            match_length.alias("width"),
            offset_delta,
        )
        .filter("token IS NOT NULL")
        .distinct()
        .withColumn("end", end.cast("int"))
        .filter(F.length("token") >= min_length)
        .withColumn("secret_start", F.col("end") - F.length("token"))
        .selectExpr(
            "row_key", "form", "end - width AS start", "secret_start", "end", "token"
        )
    )
