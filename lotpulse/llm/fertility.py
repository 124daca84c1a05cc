"""Quality filters based on tokenizer fertility: how well public vocabularies fit a text.

Prose in a given language has a characteristic number of characters per token, few byte-fallback
tokens and high token entropy. Markup, noise, encoding errors and repetition show up as outliers.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm.arrays import RaggedArray, split_batches, runs, to_string_list
from lotpulse.llm.copies import deduplicate_by_sketch, compute_lsh_sketches
from lotpulse.llm.vocabulary import Vocabulary
from lotpulse.llm.word_counts import COUNT_COLUMNS, word_counts
from lotpulse.plans.lookups import join_lookup
from lotpulse.plans.reuse import checkpointed

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Entropy is computed over windows of about this many tokens to avoid bias from text length.
ENTROPY_WINDOW = 128

# The Unicode blocks that hold each script's letters.
SCRIPTS = {
    "Latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F),),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF),),
    "Arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Tamil": ((0xB80, 0xBFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Ethiopic": ((0x1200, 0x137F),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
}
OTHER_SCRIPT = "Other"


@dataclass(frozen=True)
class Tolerance:
    """Allowed deviation of a metric from its group median. Unbounded if neither side is checked."""

    is_low_bad: bool
    is_high_bad: bool
    deviations: float = 5.0
    least_share: float = 0.0
    least_distance: float = 0.0

    def rejects(self, value: Column, quartiles: Column, fixed: Column) -> Column:
        """Flag values outside the quartile-based bounds, or the `fixed` bounds if those are null."""
        # The interquartile range of a normal distribution is 1.349 standard deviations.
        median = quartiles[1]
        stddev = (quartiles[2] - quartiles[0]) / 1.349
        margin = F.greatest(
            self.deviations * stddev,
            self.least_share * median,
            F.lit(self.least_distance),
        )
        is_low = value < F.coalesce(median - margin, fixed[0])
        is_high = value > F.coalesce(median + margin, fixed[1])
        return (is_low & self.is_low_bad) | (is_high & self.is_high_bad)


TOLERANCES = {
    "chars_per_token": Tolerance(is_low_bad=True, is_high_bad=True, least_share=0.2),
    "fallback_share": Tolerance(
        is_low_bad=False, is_high_bad=True, least_distance=0.05
    ),
    "token_entropy": Tolerance(is_low_bad=True, is_high_bad=False, least_distance=0.05),
}

# Fixed bounds for groups too small for quartiles. They cover prose under general-purpose
# vocabularies of tens of thousands of tokens, which may encode unlisted scripts entirely as bytes.
DEFAULT_BOUNDS = {
    "chars_per_token": (0.2, 7),
    "fallback_share": (0, 1),
    "token_entropy": (0.4, 1),
}
_WORD_LEVEL_BOUNDS = {
    "chars_per_token": (1.4, 7),
    "fallback_share": (0, 0.35),
    "token_entropy": (0.7, 1),
}
_LETTER_LEVEL_BOUNDS = {
    "chars_per_token": (0.6, 7),
    "fallback_share": (0, 0.75),
    "token_entropy": (0.55, 1),
}
_SYLLABLE_LEVEL_BOUNDS = {
    "chars_per_token": (0.3, 4),
    "fallback_share": (0, 1),
    "token_entropy": (0.65, 1),
}
SCRIPT_BOUNDS = {
    ("Latin",): _WORD_LEVEL_BOUNDS,
    ("Cyrillic", "Arabic", "Devanagari", "Tamil", "Thai"): _LETTER_LEVEL_BOUNDS,
    ("Han", "Kana", "Hangul"): _SYLLABLE_LEVEL_BOUNDS,
}
# Unlike other Latin-script languages, Vietnamese tokenizes into letters because of its diacritics.
LANGUAGE_BOUNDS = {("vi",): _LETTER_LEVEL_BOUNDS}


def evaluate_fertility(
    documents: DataFrame,
    tokenizer_paths: Mapping[str, str],
    tolerances: Mapping[str, Tolerance] = TOLERANCES,
    min_group_size: int = 20,
) -> DataFrame:
    """Return `compute_fertility_metrics` output plus `base_failed`, `kept` and rejection `reasons`.

    A text is `base_failed` if it has fewer than 50 words or over half are in repeated phrases. Any
    other text is kept unless a metric falls outside the bounds around its group median. Groups
    consist of the texts that pass the base checks, by language and script. A group smaller than
    `min_group_size` falls back to the whole script, then to fixed bounds if that is also too small.
    Quartiles are exact to three decimals and are computed from counts that combine map-side.

    Every row is evaluated, but exact and near duplicates count once per group, so heavily
    duplicated low-quality text cannot skew the baseline.

    Null and empty texts are `base_failed`. A null `lang` is treated as its own language. Other
    columns are ignored.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    metrics_df = checkpointed(
        _compute_metrics_with_sketches(documents, tokenizer_paths)
    )
    checks = {
        f"{name}_{metric}": partial(tolerance.rejects, fixed=_get_fixed_bounds(metric))
        for name in tokenizer_paths
        for metric, tolerance in tolerances.items()
    }
    baseline_df = _compute_baseline_quartiles(
        metrics_df.where(~base_failed), list(checks), min_group_size
    )
    violations = [
        F.when(is_outlier(F.col(column), F.col("usual")[column]), column)
        for column, is_outlier in checks.items()
    ]
    reasons = F.when(base_failed, "base").otherwise(F.concat_ws(",", *violations))
    keyed_df = metrics_df.withColumn("group", F.struct("script", "lang"))
    return join_lookup(keyed_df, baseline_df, ["group"], "doc_id").select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (reasons == "").alias("kept"),
        reasons.alias("reasons"),
        *metrics_df.drop("doc_id", "sketch", *COUNT_COLUMNS).columns,
    )


def compute_fertility_metrics(
    documents: DataFrame, tokenizer_paths: Mapping[str, str]
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, dominant `script`, `word_counts` and fertility metrics.

    Three metrics are computed for each named tokenizer, and are null for texts with no tokens:

    * `<name>_chars_per_token`: the number of code points in words divided by the token count;
    * `<name>_fallback_share`: the fraction of tokens that are raw bytes;
    * `<name>_token_entropy`: the token entropy, normalized by that of all-distinct tokens.
    """
    return _compute_metrics_with_sketches(documents, tokenizer_paths).drop("sketch")


def _compute_metrics_with_sketches(
    documents: DataFrame, tokenizer_paths: Mapping[str, str]
) -> DataFrame:
    spark = documents.sparkSession
    vocabularies = {
        name: Vocabulary(spark, path) for name, path in tokenizer_paths.items()
    }
    schema_fields = [
        "doc_id bigint, lang string, script string",
        *(f"{column} bigint" for column in COUNT_COLUMNS),
        *(f"{name}_{metric} double" for name in vocabularies for metric in TOLERANCES),
        "sketch array<bigint>",
    ]
    input_df = documents.select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text"
    )
    return input_df.mapInArrow(
        partial(_compute_batch_metrics, vocabularies), ", ".join(schema_fields)
    )


def _compute_baseline_quartiles(
    metrics_df: DataFrame, columns: list[str], min_group_size: int
) -> DataFrame:
    """Compute each column's baseline quartiles (`usual`) per `group` of script and language.

    Groups smaller than `min_group_size` use the whole script, or null if that is also too small.
    """
    quartiles = [
        F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
        for name in columns
    ]
    # Ids may be null or duplicated, so key each row by a content hash.
    keyed_df = metrics_df.withColumn(
        "key", F.xxhash64("sketch", "script", "lang", *columns)
    )
    distinct_df = keyed_df.select("key", "script", "lang", *columns).distinct()
    deduplicated_df = distinct_df.join(
        deduplicate_by_sketch(keyed_df, "key", "script", "lang"), "key", "left_semi"
    )
    rollup_df = checkpointed(
        deduplicated_df.groupingSets(
            [["script", "lang"], ["script"]], "script", "lang"
        ).agg(
            F.when(F.count("*") >= min_group_size, F.struct(*quartiles)).alias("own"),
            (F.grouping("lang") == 1).alias("is_whole_script"),
        )
    )
    script_baseline_df = rollup_df.where("is_whole_script").select(
        "script", F.col("own").alias("of_script")
    )
    return (
        rollup_df.where(~F.col("is_whole_script"))
        .join(F.broadcast(script_baseline_df), "script")
        .select(
            F.struct("script", "lang").alias("group"),
            F.coalesce("own", "of_script").alias("usual"),
        )
    )


def _get_fixed_bounds(metric: str) -> Column:
    """Return a metric's fixed lower and upper bounds by `lang`, falling back to `script`."""

    def to_literal(bounds: Mapping[str, tuple[float, float]]) -> Column:
        return F.lit([float(bound) for bound in bounds[metric]])

    bounds_expr = to_literal(DEFAULT_BOUNDS)
    for column, overrides in (("script", SCRIPT_BOUNDS), ("lang", LANGUAGE_BOUNDS)):
        for names, bounds in overrides.items():
            bounds_expr = F.when(
                F.col(column).isin(*names), to_literal(bounds)
            ).otherwise(bounds_expr)
    return bounds_expr


def _compute_batch_metrics(
    vocabularies: Mapping[str, Vocabulary], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        counts = word_counts(batch["text"])
        metadata = {"doc_id": batch["doc_id"], "lang": batch["lang"]}
        columns = (
            metadata | {"script": _detect_dominant_scripts(batch["text"])} | counts
        )
        for name, vocabulary in vocabularies.items():
            encoder = vocabulary.encoder()
            ids = encoder.encode(batch["text"])
            n_fallbacks = ids.sums(encoder.is_fallback[ids.values])
            columns[f"{name}_chars_per_token"] = _safe_divide(
                counts["word_chars"], ids.lengths
            )
            columns[f"{name}_fallback_share"] = _safe_divide(n_fallbacks, ids.lengths)
            columns[f"{name}_token_entropy"] = _token_entropy(ids, encoder.size)
        yield pa.record_batch(columns | {"sketch": compute_lsh_sketches(batch["text"])})


def _token_entropy(ids: RaggedArray, vocabulary_size: int) -> pa.Array:
    """Compute each text's token entropy over evenly sized windows, normalized by the maximum."""
    n_windows = np.ceil(ids.lengths / ENTROPY_WINDOW).astype(np.int64)
    windows = RaggedArray.ranges(np.zeros(len(ids), np.int64), n_windows)
    text_indices = windows.rows
    sizes = (ids.lengths[text_indices] + windows.values) // n_windows[text_indices]
    keys = np.sort(
        np.repeat(np.arange(len(sizes)) * vocabulary_size, sizes) + ids.values
    )
    starts, counts = runs(keys)
    max_bits = np.bincount(text_indices, sizes * np.log2(sizes), len(ids))
    redundant_bits = np.bincount(
        text_indices[keys[starts] // vocabulary_size],
        counts * np.log2(counts),
        len(ids),
    )
    return pa.array(1 - redundant_bits / np.maximum(max_bits, 1), mask=ids.lengths == 0)


@cache
def _build_script_lookup() -> np.ndarray:
    """Map code points to script ids: 2 and up for `SCRIPTS`, 1 for other letters, otherwise 0."""
    script_lookup = np.char.isalpha(
        np.arange(0x110000, dtype="<u4").view("<U1")
    ).astype(np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), start=2):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    return script_lookup


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    names = [OTHER_SCRIPT, OTHER_SCRIPT, *SCRIPTS]
    script_lookup = _build_script_lookup()

    def detect_script(text: str) -> str:
        letter_counts = np.bincount(
            script_lookup[np.frombuffer(text.encode("utf-32-le"), "<u4")], None, 1
        )
        letter_counts[0] = 0
        return names[letter_counts.argmax()]

    return pa.array(
        [detect_script(text) for text in to_string_list(texts)], pa.string()
    )


def _safe_divide(numerators: np.ndarray, denominators: np.ndarray) -> pa.Array:
    return pa.array(numerators / np.maximum(denominators, 1), mask=denominators == 0)
