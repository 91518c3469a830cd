"""Word-based language identification with backoff to progressively shorter character n-grams.

This is the HeLI method of Jauhiainen et al. (2016). A word seen in any language is scored by its log frequency in each
language. An out-of-vocabulary word gets the mean score of its longest n-grams seen in any language.

No words or n-grams are pruned. The most frequent are broadcast, up to a size limit, so most of a text is scored without
a shuffle. The rest are looked up with a join. Scores are integers, so results don't depend on which are broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    exp,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sqrt,
    when,
)

from branchwork.llm.arrays import (
    to_list_array,
    valid_window_mask,
    from_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from branchwork.llm.corpus import select_id_and_text, sanitized_text
from branchwork.llm.tasks import Columns, map_batches, stored, stored_with
from branchwork.llm.texts import Spans, Texts
from branchwork.operators.frames import disable_broadcast
from branchwork.operators.skew import salted_join
from branchwork.sources.folders import discard

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_WHOLE_WORD = 0
_BATCH_BYTES = 2**22

# A feature missing from a language is scored as _PENALTY times rarer than a single occurrence in the largest language,
# whose total count is floored at _LEAST_TOTAL.
_PENALTY, _LEAST_TOTAL = 4, 100_000

# Gains are natural logarithms, stored as fixed-point integers with this scale factor.
_GAIN_SCALE = 2**16


@dataclass(frozen=True)
class FrequentFeatures:
    """The broadcast features of one size. ``are_all`` is true if that size has no rare features.

    Each feature lists the indices of the languages that contain it, and their log-frequency gain over the rest.
    """

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    are_all: bool

    def look_up(self, items: pa.Array, languages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a language-by-item matrix of gains, and a mask of the items that were found."""
        feature_indices = pc.index_in(items, self.features).fill_null(-1).to_numpy()
        matched = np.flatnonzero(feature_indices >= 0)
        starts = self.offsets[feature_indices[matched]]
        lengths = self.offsets[feature_indices[matched] + 1] - starts
        entries = concat_ranges(starts, lengths)
        gains = np.zeros((languages, len(items)), np.int64)
        gains[self.languages[entries], np.repeat(matched, lengths)] = self.gains[
            entries
        ]
        return gains, feature_indices >= 0


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted model for the sorted ``languages``.

    ``frequent`` holds the words first, followed by the n-grams of 1, 2, ... characters. ``rare`` is a materialized
    table of all other features, each with its ``size`` and a map of its ``gains``.
    """

    languages: list[str]
    frequent: list[FrequentFeatures]
    rare: DataFrame


def fit_language_profiles(
    examples: DataFrame, longest_ngram: int = 4, broadcast_bytes: int = 2**23
) -> LanguageProfiles:
    """Fit profiles from the word and n-gram counts of rows with a ``text`` and a ``lang``, including duplicate rows.

    Words are lowercased runs of letters and marks. At most ``broadcast_bytes`` are broadcast for the words and for
    each n-gram length. The limit bounds memory use and does not affect predictions.
    """
    labelled = examples.select(
        col("lang").cast("string").alias("lang"), sanitized_text()
    ).filter("lang IS NOT NULL")
    count_schema = "size int, lang string, feature binary, count long"
    word_counts = _merge_partial_counts(
        map_batches(labelled, _count_words, count_schema, batch_bytes=_BATCH_BYTES)
    )
    ngram_counts = _merge_partial_counts(
        map_batches(
            word_counts,
            partial(_count_ngrams, longest=longest_ngram),
            count_schema,
            batch_bytes=2**20,
        )
    )
    feature_counts = word_counts.union(ngram_counts)
    sizes = range(longest_ngram + 1)
    totals = (
        feature_counts.groupBy("size", "lang")
        .agg(F.sum("count").alias("total"))
        .head(len(sizes) * MAX_LANGUAGES + 1)
    )
    if len(languages := sorted({row.lang for row in totals})) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} languages.")

    feature_gains = stored(_with_gains(feature_counts, totals, languages))
    min_bands = _min_broadcast_bands(feature_gains, broadcast_bytes)
    is_rare = expr(
        " OR ".join(
            [
                *(
                    f"size = {size} AND band < {band}"
                    for size, band in min_bands.items()
                ),
                "false",
            ]
        )
    )
    frequent_df = feature_gains.filter(~is_rare).selectExpr(
        "size", "feature", "map_keys(gains) AS lang", "map_values(gains) AS gain"
    )
    table = frequent_df.toArrow()
    discard(word_counts, ngram_counts)
    frequent = [
        _build_frequent_features(
            table.filter(pc.field("size") == size), are_all=size not in min_bands
        )
        for size in sizes
    ]
    return LanguageProfiles(
        languages, frequent, feature_gains.filter(is_rare).drop("band")
    )


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return each row's ``doc_id``, the top-scoring language ``lang_pred`` over all its words, and a ``score``.

    The score is the predicted language's softmax confidence, at most 1. A text that is null or has no letters gets
    ``und`` with score 0, as does every text if the model has no languages. Ties are broken alphabetically. Texts are
    not truncated. Rows are scored independently, so duplicate rows and null ids are preserved. Extra columns are
    ignored, and empty input produces empty output.
    """
    texts = select_id_and_text(documents)
    if not profiles.languages:
        return texts.select(
            "doc_id", lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
    max_total = array_max("totals")
    prediction = element_at(
        lit(profiles.languages), array_position("totals", max_total).cast("int")
    )
    # Words are far from independent, so confidence grows only with the square root of the word count.
    temperature = _GAIN_SCALE * sqrt(greatest("items", lit(1)))
    sum_exp = aggregate(
        "totals",
        lit(0.0),
        lambda acc, total: acc + exp((total - max_total) / temperature),
    )
    return _sum_feature_gains(texts, _WHOLE_WORD, profiles).select(
        "doc_id",
        when(col("has_letter"), prediction).otherwise(UNDETERMINED).alias("lang_pred"),
        when(col("has_letter"), 1 / sum_exp).otherwise(0.0).alias("score"),
    )


def _with_gains(
    feature_counts: DataFrame, totals: list, languages: list[str]
) -> DataFrame:
    """Compute each feature's ``gains`` by language and its frequency ``band``, which rises by 4 as its count doubles."""
    max_totals = {
        row.size: max(row.total, _LEAST_TOTAL)
        for row in sorted(totals, key=lambda row: row.total)
    }
    language_ids = {
        language: language_id for language_id, language in enumerate(languages)
    }
    scales = [
        (size, lang, language_ids[lang], _PENALTY * max_totals[size] / total)
        for size, lang, total in totals
    ]
    schema = pa.schema(
        {
            "size": pa.int32(),
            "lang": pa.string(),
            "number": pa.int32(),
            "scale": pa.float64(),
        }
    )
    scales = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in scales], schema
    )
    entry_expr = f"struct(number, bigint(ln(count * scale) * {_GAIN_SCALE}))"
    return (
        feature_counts.join(
            broadcast(feature_counts.sparkSession.createDataFrame(scales)),
            ["size", "lang"],
        )
        .groupBy("size", "feature")
        .agg(
            expr(f"map_from_entries(collect_list({entry_expr})) AS gains"),
            expr("int(4 * log2(sum(count))) AS band"),
        )
    )


def _min_broadcast_bands(feature_gains: DataFrame, max_bytes: int) -> dict[int, int]:
    """Return the lowest band to broadcast for each size whose features don't all fit in ``max_bytes``."""
    band_bytes = (
        feature_gains.groupBy("size", "band")
        .agg(expr("sum(length(feature) + 12 + 12 * size(gains))"))
        .collect()
    )
    cumulative_bytes, min_bands = {}, {}
    for size, band, num_bytes in sorted(band_bytes, reverse=True):
        cumulative_bytes[size] = cumulative_bytes.get(size, 0) + num_bytes
        if cumulative_bytes[size] > max_bytes:
            min_bands.setdefault(size, band + 1)
    return min_bands


def _sum_feature_gains(
    texts: DataFrame, size: int, profiles: LanguageProfiles
) -> DataFrame:
    """Score rows of a key and a ``text`` on their features of the given size.

    Returns each row's feature count (``items``), matched feature count (``known``) and gains per language (``totals``).
    """
    num_languages = len(profiles.languages)
    key_field = texts.schema[0]
    schema = f"""{key_field.name} {key_field.dataType.simpleString()}, has_letter boolean, items long, known long,
        totals array<long>, pending array<binary>"""
    score_batch = partial(_sum_frequent_gains, size=size, languages=num_languages)
    batch_bytes = _BATCH_BYTES // (1 + num_languages // 16)
    partial_scores = map_batches(
        texts,
        score_batch,
        schema,
        model=profiles.frequent[size],
        batch_bytes=batch_bytes,
    )
    with_row_ids = partial_scores.withColumn("row", monotonically_increasing_id())
    partial_scores, metrics = stored_with(with_row_ids, asked=F.sum(F.size("pending")))
    if not metrics["asked"]:
        return partial_scores

    pending = partial_scores.selectExpr("row", "explode(pending) AS feature")
    gain_lookup = backoff_gains = profiles.rare.filter(col("size") == size).drop("size")
    if size == _WHOLE_WORD:
        unseen_words = (
            pending.select("feature")
            .distinct()
            .join(disable_broadcast(gain_lookup), "feature", "left_anti")
        )
        gain_lookup = gain_lookup.union(
            backoff_gains := _compute_backoff_gains(unseen_words, profiles)
        )
    totals = array(
        *(
            expr(f"sum(coalesce(gains[{language_id}], 0))")
            for language_id in range(num_languages)
        )
    ).alias("more_totals")
    joined = salted_join(pending, disable_broadcast(gain_lookup), ["feature"])
    pending_scores = joined.groupBy("row").agg(expr("count(*) AS more_known"), totals)
    scores = partial_scores.join(
        disable_broadcast(pending_scores), "row", "left"
    ).selectExpr(
        *(
            key_field.name,
            "has_letter",
            "items",
            "known + coalesce(more_known, 0) AS known",
        ),
        "coalesce(zip_with(totals, more_totals, (total, more) -> total + more), totals) AS totals",
    )
    scores = stored(scores)
    discard(partial_scores, backoff_gains)
    return scores


def _compute_backoff_gains(
    unseen_words: DataFrame, profiles: LanguageProfiles
) -> DataFrame:
    """Return the mean ``gains`` of the longest known n-grams of each word ``feature``, omitting words with none."""
    language_ids_expr = f"sequence(0, {len(profiles.languages) - 1})"
    mean_gains_expr = f"map_from_arrays({language_ids_expr}, transform(totals, total -> total div known)) AS gains"
    backoff_gains = profiles.rare.drop("size").limit(0)
    intermediates = []
    for size in range(len(profiles.frequent) - 1, 0, -1):
        intermediates.append(
            scores := _sum_feature_gains(
                unseen_words.selectExpr("feature", "string(feature) AS text"),
                size,
                profiles,
            )
        )
        backoff_gains = backoff_gains.union(
            scores.filter("known > 0").selectExpr("feature", mean_gains_expr)
        )
        if (unseen_words := scores.filter("known = 0")).isEmpty():
            break
    backoff_gains = stored(backoff_gains)
    discard(*intermediates)
    return backoff_gains


def _sum_frequent_gains(
    batch: pa.RecordBatch, frequent: FrequentFeatures, size: int, languages: int
) -> Columns:
    if size == _WHOLE_WORD:
        features, codes, offsets = _split_words(batch["text"])
    else:
        ngrams = _ngrams(batch["text"], size)
        (features, codes), offsets = ngrams.distinct(), ngrams.offsets
    gains, is_known = frequent.look_up(
        features := features.cast(pa.binary()), languages
    )
    totals = np.stack(
        [segment_sums(language_gains[codes], offsets) for language_gains in gains],
        axis=1,
    )
    is_pending = ~is_known[codes] & (size == _WHOLE_WORD or not frequent.are_all)
    return {
        batch.column_names[0]: batch[0],
        "has_letter": _matches_regex(batch["text"], r"\pL"),
        "items": np.diff(offsets),
        "known": segment_sums(is_known[codes], offsets),
        "totals": to_list_array(totals.ravel(), np.arange(len(batch) + 1) * languages),
        "pending": to_list_array(
            features.take(codes[is_pending]),
            lengths_to_offsets(segment_sums(is_pending, offsets)),
        ),
    }


def _split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize the texts and return a word dictionary, each token's index into it, and each text's token offset."""
    texts = Texts.of(column).lower()
    in_word = texts.between("a", "z")
    lead_offsets = np.flatnonzero(texts.data >= 0xC0)
    widths = (
        2
        + (texts.data[lead_offsets] >= 0xE0).astype(np.int64)
        + (texts.data[lead_offsets] >= 0xF0)
    )
    characters, codes = texts.spans(lead_offsets, lead_offsets + widths).distinct()
    is_letter = _matches_regex(characters.cast(pa.string()), r"[\pL\pM]")[codes]
    in_word[concat_ranges(lead_offsets[is_letter], widths[is_letter])] = True
    spans = texts.runs(in_word)
    words, codes = spans.distinct()
    return pc.utf8_lower(words.cast(pa.string())), codes, spans.offsets


def _matches_regex(strings: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(strings, pattern).to_numpy(zero_copy_only=False)


def _ngrams(words: pa.Array, size: int) -> Spans:
    """Return each word's character n-grams. Except for unigrams, words are padded with a space on both sides."""
    texts = Texts.of(
        words if size == 1 else pc.binary_join_element_wise("", words, "", " ")
    )
    starts = texts.character_starts()
    char_offsets = np.searchsorted(starts, texts.offsets)
    window_starts = np.flatnonzero(valid_window_mask(char_offsets, size))
    ends = np.append(starts, len(texts.data))[window_starts + size]
    return Spans(
        texts.data,
        starts[window_starts],
        ends,
        lengths_to_offsets(np.maximum(np.diff(char_offsets) - size + 1, 0)),
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, codes, offsets = _split_words(batch["text"])
    return _aggregate_feature_counts(
        _WHOLE_WORD,
        words.cast(pa.binary()),
        codes,
        batch["lang"],
        owners(offsets),
        np.ones(len(batch)),
    )


def _count_ngrams(batch: pa.RecordBatch, longest: int) -> Columns:
    words = batch["feature"].cast(pa.string())
    weights = batch["count"].to_numpy()
    tables = []
    for size in range(1, longest + 1):
        ngrams = _ngrams(words, size)
        tables.append(
            pa.table(
                dict(
                    _aggregate_feature_counts(
                        size,
                        *ngrams.distinct(),
                        batch["lang"],
                        owners(ngrams.offsets),
                        weights,
                    )
                )
            )
        )
    counts = pa.concat_tables(tables)
    return dict(zip(counts.column_names, counts.columns))


def _aggregate_feature_counts(
    size: int,
    features: pa.Array,
    codes: np.ndarray,
    languages: pa.Array,
    row_indices: np.ndarray,
    weights: np.ndarray,
) -> Columns:
    """Sum row ``weights`` by feature and language. Occurrence i is feature ``codes[i]`` in row ``row_indices[i]``."""
    languages = languages.dictionary_encode()
    occurrences = pa.table(
        {
            "place": codes,
            "language": languages.indices.take(row_indices),
            "weight": weights[row_indices],
        }
    )
    totals = occurrences.group_by(["place", "language"], use_threads=False).aggregate(
        [("weight", "sum")]
    )
    return {
        "size": np.full(len(totals), size, np.int32),
        "lang": languages.dictionary.take(totals["language"]),
        "feature": features.take(totals["place"]),
        "count": totals["weight_sum"].cast(pa.int64()),
    }


def _merge_partial_counts(counts: DataFrame) -> DataFrame:
    return stored(
        counts.groupBy("size", "lang", "feature").agg(F.sum("count").alias("count"))
    )


def _build_frequent_features(table: pa.Table, are_all: bool) -> FrequentFeatures:
    (languages, offsets), (gains, _) = (
        from_list_array(table[name].combine_chunks()) for name in ("lang", "gain")
    )
    return FrequentFeatures(
        table["feature"].combine_chunks().cast(pa.binary()),
        offsets,
        languages,
        gains,
        are_all,
    )
