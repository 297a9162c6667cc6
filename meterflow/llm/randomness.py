"""Statistical tests for whether a token looks like encoded random bytes, using the DataFrame API."""

import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.frames import constant, stored

# Each encoding's symbols in value order. Smaller alphabets are listed first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")
_GRID_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that matches the token, or null if none does.

    Tokens without digits only match alphabets with both letter cases and digits. A random token
    would use all three, while a long word could look fairly uniform in a single-case alphabet.
    """

    def matches_alphabet(alphabet: str) -> Column:
        in_alphabet = token.rlike(f"^[{re.escape(alphabet)}]+$")
        return (
            in_alphabet if len(alphabet) >= 62 else in_alphabet & token.rlike("[0-9]")
        )

    return F.coalesce(
        *(
            F.when(matches_alphabet(alphabet), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Compute randomness p-values for each `token` with a recognized encoding.

    The null hypothesis is that the token's symbols are independent and uniformly distributed.

    - p_symbols, p_classes: chi-squared uniformity tests over individual symbols and over character
      classes (digits, uppercase, lowercase, punctuation). The class test has power on tokens too
      short for the symbol test.
    - p_runs: runs test over the lower and upper halves of the alphabet.
    - p_serial: lag-1 serial correlation test on symbol values.
    - p_value: the minimum of the four, with the Sidak correction. The correction remains valid even
      though the runs and serial correlation tests tend to reject together.
    """
    token, length = F.col("token"), F.length("token")
    alphabet = constant(ALPHABETS, "map<string, string>")[F.col("encoding")]
    alphabet_size = F.length("alphabet")
    centred = F.transform(
        F.split(token, ""),
        lambda symbol: F.position(symbol, F.col("alphabet")) - (alphabet_size + 1) / 2,
    )
    adjacent_values = F.slice("values", 1, length - 1), F.slice("values", 2, length - 1)
    features = (
        tokens.select("token", infer_encoding(token).alias("encoding"))
        .filter("encoding IS NOT NULL AND length(token) > 1")
        .withColumn("alphabet", alphabet)
        .withColumn("values", centred)
        .withColumn(
            "products", F.zip_with(*adjacent_values, lambda left, right: left * right)
        )
    )

    def compute_symbol_term(symbol: Column) -> Column:
        return _chi_squared_term(
            length - F.length(F.replace(token, symbol)), length / alphabet_size
        )

    class_sizes = [
        F.regexp_count("alphabet", F.lit(pattern)) for pattern in _SYMBOL_CLASSES
    ]
    class_chi2 = sum(
        _chi_squared_term(
            F.regexp_count(token, F.lit(pattern)), length * (class_size / alphabet_size)
        )
        for pattern, class_size in zip(_SYMBOL_CLASSES, class_sizes)
    )
    symbol_chi2 = _array_sum(F.transform(F.split("alphabet", ""), compute_symbol_term))
    sign_changes = F.size(F.filter("products", lambda product: product < 0))
    num_pairs = length - 1
    variance = (alphabet_size * alphabet_size - 1) / 12
    p_values = {
        "p_symbols": _chi_squared_tail(symbol_chi2, alphabet_size - 1),
        "p_classes": _chi_squared_tail(class_chi2, sum(map(F.signum, class_sizes)) - 1),
        "p_runs": 2
        * _normal_tail(F.abs(2 * sign_changes - num_pairs) / F.sqrt(num_pairs)),
        "p_serial": 2
        * _normal_tail(
            F.abs(_array_sum(F.col("products"))) / variance / F.sqrt(num_pairs)
        ),
    }
    results = features.select(
        "token", "encoding", *(p.alias(name) for name, p in p_values.items())
    )
    return results.withColumn("p_value", 1 - (1 - F.least(*p_values)) ** len(p_values))


def filter_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the distinct `token` values that pass the randomness tests, with their p-values."""
    return drop_significant_tokens(
        stored(run_randomness_tests(tokens.distinct())), false_discovery_rate
    )


def drop_significant_tokens(
    results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Drop the tokens that the Benjamini-Hochberg procedure flags as non-random.

    The expected fraction of dropped tokens that are actually random is at most
    `false_discovery_rate`. The tests have less power on short tokens, so each encoding and length
    bucket (two per doubling) has its own cutoff. P-values are rounded up to a fine logarithmic grid
    so that a small histogram can replace a full sort.

    Tokens without digits also get separate cutoffs. Nearly all are words, names and paths, whose
    volume would otherwise raise the cutoff for keys to almost `false_discovery_rate`.
    """
    log_p_value = F.log10(F.greatest("p_value", F.lit(_MIN_P_VALUE)))
    bucketed = results.withColumns(
        {
            "length_class": F.floor(2 * F.log2(F.length("token"))),
            "has_digit": F.col("token").rlike("[0-9]"),
            "grade": F.ceil(log_p_value * _GRID_STEPS_PER_DECADE),
        }
    )
    group_keys = ["encoding", "length_class", "has_digit"]
    window = Window.partitionBy(group_keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("grade")) / F.sum(
        "count"
    ).over(window)
    cutoffs = (
        bucketed.groupBy(*group_keys, "grade")
        .count()
        .withColumn("limit", false_discovery_rate * cumulative_fraction)
        .filter(F.pow(10, F.col("grade") / _GRID_STEPS_PER_DECADE) <= F.col("limit"))
        .groupBy(group_keys)
        .agg(F.max("grade").alias("cutoff"))
    )
    # Safe to broadcast: at most 8 encodings x 62 length buckets x 2 has_digit values.
    with_cutoffs = bucketed.join(F.broadcast(cutoffs), group_keys, "left")
    return with_cutoffs.filter("cutoff IS NULL OR grade > cutoff").select(
        results.columns
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _chi_squared_term(observed: Column, expected: Column) -> Column:
    return F.coalesce(F.try_divide((observed - expected) ** 2, expected), F.lit(0.0))


def _normal_tail(z: Column) -> Column:
    """Return P(Z > z) using Page's logistic approximation (1977), accurate to within 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z**3))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the upper-tail probability with the Wilson-Hilferty cube-root transform (1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )
