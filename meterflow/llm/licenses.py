"""Detect licence notices with a paragraph classifier and validate them against templates.

A multinomial logistic regression classifies each paragraph from its unigrams and bigrams. Besides
the licence families it has two classes: `unknown` for unrecognised licence terms, and `none`. Its
probabilities are calibrated on held-out examples. A predicted family is accepted only if it meets
both the probability and the template overlap thresholds; otherwise the notice is `unknown`.

Training uses MLlib. Inference uses only DataFrame functions and does not shuffle text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.llm import license_notices as notices
from meterflow.llm.frames import constant, select_id_and_text, row_key, stored
from meterflow.runtime import run_concurrently

UNKNOWN, NONE = "unknown", "none"

# Match any line break except a line wrap (one after 40+ characters that do not end a sentence).
_PARAGRAPH_BREAK = r"\n(?<![^\n]{39}[^.!?\s][ \r]{0,2}\n)"
_NUM_VARIANTS = 40
_WORD_DROPOUT_PERCENT = 6
_HELD_OUT_FOLDS = 5
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]


@dataclass(frozen=True)
class LicenseModel:
    """Class weights for each vocabulary n-gram, and each family's templates as n-gram indices."""

    classes: Sequence[str]
    vocabulary: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Mapping[str, Sequence[Sequence[int]]]
    temperature: float = 1.0


def build_default_examples(spark: SparkSession) -> DataFrame:
    """Build training examples (family, text) from the texts in `license_notices`."""
    texts = notices.TEMPLATES | {
        UNKNOWN: notices.OTHER_TERMS,
        NONE: notices.HARD_NEGATIVES,
    }
    names = notices.NAMES | {UNKNOWN: notices.OTHER_NAMES}
    examples = [
        {"family": family, "text": text}
        for family, family_texts in texts.items()
        for text in (
            *family_texts,
            *(s.format(n) for n in names.get(family, ()) for s in notices.SENTENCES),
        )
    ]
    examples_array = constant(examples, "array<struct<family string, text string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(examples_array))


def train_license_model(
    examples: DataFrame, max_examples: int = 2_000, max_ngrams: int = 20_000
) -> LicenseModel:
    """Train the classifier on labelled paragraphs (`family`, `text`), also used as templates.

    Uses at most `max_examples` examples, sampled by hash, and their `max_ngrams` most frequent
    n-grams. Each example is augmented with word dropout. The calibration temperature comes from a
    second model that holds out every fifth example of each family for validation; it defaults to 1
    if no family has five examples.

    Drops duplicates and rows with nulls. Raises ValueError if there are fewer than two families.
    """
    examples = examples.select("family", "text").dropna().distinct()
    examples = stored(
        examples.orderBy(F.xxhash64("family", "text")).limit(max_examples)
    )
    example_ngrams = examples.select(
        "family", _extract_ngrams(_tokenize(F.col("text"))).alias("grams")
    ).collect()
    classes = sorted({row.family for row in example_ngrams})
    if len(classes) < 2:
        raise ValueError("the examples must cover at least two families")

    label = F.array_position(F.lit(classes), F.col("family")) - 1
    augmented = stored(_augment_examples(examples).withColumn("label", label))
    vectorizer = CountVectorizer(inputCol="grams", outputCol="features", binary=True)
    vectorizer = vectorizer.setVocabSize(max_ngrams).fit(augmented)
    vocab_index = {ngram: i for i, ngram in enumerate(vectorizer.vocabulary)}
    templates = {family: [] for family in classes}
    for family, ngrams in example_ngrams:
        templates[family].append(
            sorted({vocab_index[ngram] for ngram in ngrams if ngram in vocab_index})
        )

    def fit(train_df: DataFrame) -> LicenseModel:
        regression = LogisticRegression(
            family="multinomial", regParam=1e-4, standardization=False
        )
        regression = regression.setTol(1e-4).fit(vectorizer.transform(train_df))
        weights = regression.coefficientMatrix.toArray().T.tolist()
        intercepts = regression.interceptVector.toArray().tolist()
        return LicenseModel(classes, list(vocab_index), weights, intercepts, templates)

    def calibrate() -> float:
        return _fit_temperature(
            fit(augmented.filter("NOT held_out")), augmented.filter("held_out")
        )

    model, temperature = run_concurrently(
        examples.sparkSession, partial(fit, augmented), calibrate
    )
    return replace(model, temperature=temperature)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Return the doc_id, `license`, confirmed `families` and `notices` for each row.

    A paragraph is a line plus any wrapped continuation lines, as in a source file header, and is
    indexed from 0. Each notice holds its paragraph index, family, predicted class probability and
    overlap (the largest fraction of a template's n-grams found in the paragraph). Paragraphs with
    an overlap below half of `min_overlap` are not reported. `license` is the most probable
    confirmed family, falling back to `unknown` if there is any notice and `none` otherwise.

    Null or empty texts have no notices. Long texts are not truncated. Ties go to the earlier
    paragraph. Rows with null or duplicate ids are preserved, each with the notices of its own text.
    Other columns are ignored. Empty input returns an empty result.
    """
    texts = select_id_and_text(docs).select("*", row_key())
    predictions = stored(
        _classify_paragraphs(_extract_paragraph_features(texts, model), model)
    )
    is_confirmed = (F.col("probability") >= min_probability) & (
        F.col("overlap") >= min_overlap
    )
    family = F.when(is_confirmed, F.col("choice")).otherwise(UNKNOWN).alias("family")
    notice = F.struct("paragraph", family, "probability", "overlap")
    notices_by_row = (
        predictions.filter(
            (F.col("choice") != NONE) & (F.col("overlap") >= min_overlap / 2)
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
    )

    df = texts.join(stored(notices_by_row), "row_key", "left")
    df = df.withColumn("notices", F.coalesce("notices", F.array()))
    confirmed_notices = F.filter("notices", lambda notice: notice["family"] != UNKNOWN)
    sort_keys = F.transform(
        confirmed_notices,
        lambda n: F.struct(
            -n["probability"], n["paragraph"], n["family"].alias("family")
        ),
    )
    fallback = F.when(F.size("notices") > 0, UNKNOWN).otherwise(NONE)
    return df.select(
        "doc_id",
        F.coalesce(F.array_min(sort_keys)["family"], fallback).alias("license"),
        F.array_sort(F.array_distinct(confirmed_notices["family"])).alias("families"),
        "notices",
    )


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)


def _pair_with_next(words: Column) -> Column:
    """Pair each word with the next one. The last word is paired with null."""
    return F.arrays_zip(
        words.alias("word"), F.slice(words, 2, F.size(words)).alias("next")
    )


def _extract_ngrams(words: Column) -> Column:
    """Extract candidate unigrams and bigrams. Skip numbers, as versions don't identify a family."""

    def build_ngram(*tokens: Column) -> Column:
        all_have_letters = F.forall(F.array(*tokens), lambda word: word.rlike(r"\p{L}"))
        has_content_word = F.exists(
            F.array(*tokens), lambda word: ~word.isin(*notices.FUNCTION_WORDS)
        )
        return F.when(all_have_letters & has_content_word, F.concat_ws(" ", *tokens))

    def build_pair_ngrams(pair: Column) -> Column:
        return F.array(
            build_ngram(pair["word"]), build_ngram(pair["word"], pair["next"])
        )

    return F.array_compact(
        F.flatten(F.transform(_pair_with_next(words), build_pair_ngrams))
    )


def _augment_examples(examples: DataFrame) -> DataFrame:
    """Augment examples with word dropout, returning columns family, grams and held_out.

    Dropout for `none` spans 0-100%, as most real paragraphs match only one or two of their words.
    """
    row_number = F.row_number().over(
        Window.partitionBy("family").orderBy(F.xxhash64("text"), "text")
    )
    df = examples.withColumn("held_out", row_number % _HELD_OUT_FOLDS == 0)
    df = df.withColumn(
        "variant", F.explode(F.sequence(F.lit(0), F.lit(_NUM_VARIANTS - 1)))
    )
    none_class_dropout = F.when(
        F.col("family") == NONE, F.col("variant") * 100 / (_NUM_VARIANTS - 1)
    )
    dropout_percent = none_class_dropout.otherwise(_WORD_DROPOUT_PERCENT)

    def should_keep_word(word: Column, position: Column) -> Column:
        return (
            F.pmod(F.xxhash64("text", "variant", word, position), 100)
            >= dropout_percent
        )

    df = df.withColumn("words", F.filter(_tokenize(F.col("text")), should_keep_word))
    return df.select(
        "family", _extract_ngrams(F.col("words")).alias("grams"), "held_out"
    )


def _fit_temperature(model: LicenseModel, held_out: DataFrame) -> float:
    vocab_index = constant(
        {ngram: i for i, ngram in enumerate(model.vocabulary)}, "map<string, int>"
    )
    features = F.array_distinct(
        F.array_compact(F.transform("grams", lambda ngram: vocab_index[ngram]))
    )
    scored = held_out.select("label", _logits(features, model).alias("logits"))
    scored = scored.withColumn("temperature", F.explode(F.lit(_TEMPERATURES)))
    true_class_prob = _softmax_probability(
        F.col("logits")[F.col("label").cast("int")], F.col("temperature")
    )
    loss = -F.log(F.greatest(true_class_prob, F.lit(math.ulp(1.0))))
    losses = dict(scored.groupBy("temperature").agg(F.sum(loss)).collect())
    return min(losses, key=losses.get, default=1.0)


def _logits(features: Column, model: LicenseModel) -> Column:
    weights = constant(model.weights, "array<array<double>>")

    def add_feature_weights(logits: Column, feature: Column) -> Column:
        return F.zip_with(
            logits, weights[feature], lambda logit, weight: logit + weight
        )

    return F.aggregate(
        features, constant(model.intercepts, "array<double>"), add_feature_weights
    )


def _softmax_probability(logit: Column, temperature: Column | float) -> Column:
    """Return the temperature-scaled softmax probability of one element of the `logits` column."""

    def add_exp_term(acc: Column, other_logit: Column) -> Column:
        return acc + F.exp((other_logit - logit) / temperature)

    return 1 / F.aggregate("logits", F.lit(0.0), add_exp_term)


def _extract_paragraph_features(texts: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each paragraph's n-gram indices in the bounded vocabulary, if it has any matches."""
    vocabulary = F.posexplode(constant(model.vocabulary, "array<string>")).alias(
        "feature", "gram"
    )
    vocabulary = texts.sparkSession.range(0, 1, 1, 1).select(vocabulary)
    key_columns = ["row_key", "paragraph"]
    ngrams = F.array("word", F.concat("word", F.lit(" "), "next"))
    paragraphs = F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias(
        "paragraph", "lines"
    )
    return (
        texts.select("row_key", paragraphs)
        .select(*key_columns, _tokenize(F.col("lines")).alias("words"))
        .select(*key_columns, F.inline(_pair_with_next(F.col("words"))))
        .select(*key_columns, F.explode(ngrams).alias("gram"))
        .join(F.broadcast(vocabulary), "gram")
        .groupBy(key_columns)
        .agg(F.sort_array(F.collect_set("feature")).alias("features"))
    )


def _classify_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    max_logit = F.array_max("logits")
    prediction = F.element_at(
        F.lit(list(model.classes)), F.array_position("logits", max_logit).cast("int")
    )
    templates = constant(model.templates, "map<string, array<array<int>>>")[
        F.col("choice")
    ]

    def compute_overlap(template: Column) -> Column:
        return F.try_divide(
            F.size(F.array_intersect(template, "features")), F.size(template)
        )

    return (
        paragraphs.withColumn("logits", _logits(F.col("features"), model))
        .withColumn("choice", prediction)
        .select(
            "row_key",
            "paragraph",
            "choice",
            _softmax_probability(max_logit, model.temperature).alias("probability"),
            F.array_max(F.transform(templates, compute_overlap)).alias("overlap"),
        )
    )
