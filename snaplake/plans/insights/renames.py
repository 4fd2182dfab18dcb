"""Schema matching: map renamed columns to a dataset's common columns.

A *layout* is a list of column names shared by one or more files. Each uncommon column in a layout
is compared with the common columns missing from that layout, by header, word and value shape
similarity. Values are first aggregated into feature counts, and columns are joined only on shared
features, so the cost scales with the data size rather than the number of column pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    lower,
    map_from_entries,
    map_values,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
)

from snaplake.functions.paths import PROCESSED_PREFIX, is_csv, extract_top_folder
from snaplake.operators.skew import splittable_join
from snaplake.plans.ingest.conversion import write_merged_table
from snaplake.sinks.daily import DailyTable
from snaplake.sources.csv_files import read_csv_records
from snaplake.workspace import materialize

# A column is common (`usual`) if it appears in at least this share of its dataset's files.
COMMON_COLUMN_MIN_SHARE = 0.1
# The weight of each similarity measure, and the minimum score for a match.
SIMILARITY_WEIGHTS = {"header": 0.3, "word": 0.35, "shape": 0.35}
MIN_SCORE = 0.45
# Numeric columns are hard to distinguish by value, so they also require this header similarity.
MIN_NUMERIC_HEADER_SIMILARITY = 0.6

_LAYOUT_COLUMN_KEY = ["dataset", "layout", "column_name"]
_TARGET_COLUMN_KEY = ["dataset", "table_column"]


def match_renamed_columns(processed_zone: DataFrame) -> DataFrame:
    """Map each dataset's column names to a target `table_column`, with a count of `files`.

    `match` is 'usual' (a common column), 'respelled' (same alphanumeric characters), 'renamed'
    (matched by its values) or 'unmatched' (kept as a separate column). A name such as
    'unnamed:_1' can have several rows, since it can map to a different target in each layout.
    """
    mean_score = F.sum(col("score") * col("files")) / F.sum("files")
    grouped = match_layouts(processed_zone).groupBy(
        "dataset", "column_name", "table_column", "match"
    )
    return grouped.agg(
        F.sum("files").alias("files"), F.round(mean_score, 3).alias("score")
    )


def match_layouts(processed_zone: DataFrame) -> DataFrame:
    """Match columns as in `match_renamed_columns`, returning one row per `layout` and column."""
    profiles = materialize(_profile_columns(processed_zone), "profiles")
    layout_columns = materialize(_summarize_layout_columns(profiles), "places")
    matches = _select_mutual_best_matches(
        _drop_cooccurring_pairs(
            _score_candidates(profiles, layout_columns), layout_columns
        )
    )
    match_type = (
        when(col("usual"), "usual")
        .when(col("table_column").isNull(), "unmatched")
        .when(
            _strip_non_alphanumeric("column_name")
            == _strip_non_alphanumeric("table_column"),
            "respelled",
        )
        .otherwise("renamed")
    )
    result_columns = {
        "match": match_type,
        "table_column": coalesce("table_column", "column_name"),
    }
    return layout_columns.join(matches, _LAYOUT_COLUMN_KEY, "left").withColumns(
        result_columns
    )


def merge_conformed(
    processed_zone: DataFrame, dataset: str, table: DailyTable
) -> DataFrame:
    """Merge a dataset's CSV files into one table, renaming each column to its matched target."""
    files = processed_zone.filter(is_csv(f"{PROCESSED_PREFIX}{dataset}/"))
    column_mapping = map_from_entries(
        collect_list(struct("column_name", "table_column"))
    )
    layouts = (
        match_layouts(files).groupBy("layout").agg(column_mapping.alias("targets"))
    )
    layouts = materialize(layouts, "layouts")
    records = read_csv_records(files, distinct_names=True).select("*", _layout_hash())
    conformed_names = transform("column_names", lambda name: col("targets")[name])
    records = splittable_join(records, layouts, ["layout"]).withColumn(
        "column_names", conformed_names
    )
    headers = layouts.select(map_values("targets").alias("column_names"))
    return write_merged_table(records, headers, table)


def _layout_hash() -> Column:
    return xxhash64("column_names").alias("layout")


def _is_placeholder() -> Column:
    return col("column_name").startswith("unnamed:")


def _strip_non_alphanumeric(name: str) -> Column:
    return regexp_replace(name, r"[^\p{L}\p{N}]", "")


def _profile_columns(processed_zone: DataFrame) -> DataFrame:
    """Count each `feature` per layout column and `kind` (word, shape, number or file)."""
    files = processed_zone.filter(is_csv() & extract_top_folder().isNotNull())
    records = read_csv_records(files, distinct_names=True, keep_empty=True)
    cells = records.select(
        extract_top_folder().alias("dataset"),
        _layout_hash(),
        (coalesce("record_idx", lit(0)) == 0).alias("opens_file"),
        "fields",
        posexplode("column_names").alias("at", "column_name"),
    ).withColumn("value", trim(get("fields", "at")))

    def make_feature(kind: str, text: Column) -> Column:
        return struct(lit(kind).alias("kind"), text.alias("feature"))

    # A value's shape is its distinct character classes: '2026-06-24' -> '9-', 'Ann Lee' -> 'Aa '.
    char_classes = col("value")
    for pattern, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"\d+", "9"),
    ):
        char_classes = regexp_replace(char_classes, pattern, symbol)
    shape = array_join(array_distinct(split(char_classes, "")), "")
    words = regexp_extract_all(lower("value"), lit(r"[\p{L}\p{N}]+"), 0)
    is_number = col("value").rlike(r"\A[+-]?\d++(?:\.\d++)?\z").cast("string")
    features = concat(
        array(make_feature("number", is_number)),
        array(
            make_feature("file", when(col("opens_file"), "")),
            make_feature("shape", shape),
        ),
        transform(coalesce(words, array()), lambda word: make_feature("word", word)),
    )
    feature_rows = cells.select(*_LAYOUT_COLUMN_KEY, inline(features)).dropna(
        subset="feature"
    )
    return feature_rows.groupBy(*_LAYOUT_COLUMN_KEY, "kind", "feature").count()


def _summarize_layout_columns(profiles: DataFrame) -> DataFrame:
    """Return each layout column with its count of `files` and a `usual` flag for common names."""
    layout_columns = profiles.filter(col("kind") == "file").select(
        *_LAYOUT_COLUMN_KEY, col("count").alias("files")
    )
    layouts = layout_columns.select("dataset", "layout", "files").distinct()
    dataset_totals = layouts.groupBy("dataset").agg(F.sum("files").alias("all_files"))
    name_stats = layout_columns.groupBy("dataset", "column_name").agg(
        F.sum("files").alias("files")
    )
    is_common = (
        col("files") >= col("all_files") * COMMON_COLUMN_MIN_SHARE
    ) & ~_is_placeholder()
    name_stats = splittable_join(name_stats, dataset_totals, ["dataset"])
    name_stats = name_stats.select("dataset", "column_name", is_common.alias("usual"))
    return splittable_join(layout_columns, name_stats, ["dataset", "column_name"])


def _compute_feature_shares(
    counts: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Compute each feature's share within its `keys` and `kind` group.

    The group's count-weighted mean share is returned as `mean_<output_column>`.
    """
    group_keys = [*keys, "kind"]
    count = col("count").cast("double")
    mean_share = (F.sum(count * count) / F.sum(count) ** 2).alias(
        f"mean_{output_column}"
    )
    totals = counts.groupBy(*group_keys).agg(F.sum(count).alias("total"), mean_share)
    share = (count / col("total")).alias(output_column)
    return splittable_join(counts, totals, group_keys).select(
        *group_keys, "feature", share, f"mean_{output_column}"
    )


def _score_candidates(profiles: DataFrame, layout_columns: DataFrame) -> DataFrame:
    """Compute a `score` from 0 to 1 for each candidate pair of uncommon and common columns."""
    # Reuse each column's file-count row as a feature for its normalized header.
    is_file = col("kind") == "file"
    profiles = profiles.withColumn(
        "feature",
        when(is_file, _strip_non_alphanumeric("column_name")).otherwise(col("feature")),
    )
    profiles = splittable_join(profiles, layout_columns, _LAYOUT_COLUMN_KEY)
    target_profiles = profiles.filter("usual").withColumnRenamed(
        "column_name", "table_column"
    )
    target_counts = target_profiles.groupBy(*_TARGET_COLUMN_KEY, "kind", "feature").agg(
        F.sum("count").alias("count")
    )
    shared_features = splittable_join(
        _compute_feature_shares(
            profiles.filter(~col("usual")), _LAYOUT_COLUMN_KEY, "share"
        ),
        _compute_feature_shares(target_counts, _TARGET_COLUMN_KEY, "usual_share"),
        ["dataset", "kind", "feature"],
    )

    def sum_for_kind(kind: str, value: Column) -> Column:
        return coalesce(F.sum(when(col("kind") == kind, value)), lit(0.0))

    source_name = _strip_non_alphanumeric("column_name")
    target_name = _strip_non_alphanumeric("table_column")
    max_length = greatest(length(source_name), length(target_name), lit(1))
    # Word similarity combines the share of source words found in the target column with their
    # frequency there, relative to the target's own words.
    word_coverage = sum_for_kind("word", col("share"))
    relative_frequency = sum_for_kind(
        "word", col("share") * col("usual_share") / col("mean_usual_share")
    )
    similarities = {
        "header": 1 - levenshtein(source_name, target_name) / max_length,
        "word": sqrt(word_coverage * least(relative_frequency, lit(1.0))),
        "shape": sum_for_kind("shape", sqrt(col("share") * col("usual_share"))),
    }
    weighted_score = sum(
        similarities[kind] * weight for kind, weight in SIMILARITY_WEIGHTS.items()
    )
    numeric_share = when(col("feature") == "true", greatest("share", "usual_share"))
    has_similar_header = (
        greatest(similarities["header"], _abbreviation_score(source_name, target_name))
        >= MIN_NUMERIC_HEADER_SIMILARITY
    )
    is_ambiguous_numeric = (
        sum_for_kind("number", numeric_share) > 0.5
    ) & ~has_similar_header
    score = (
        when(source_name == target_name, 1.0)
        .when(~is_ambiguous_numeric, F.round(weighted_score, 6))
        .otherwise(0.0)
    )
    return shared_features.groupBy(*_LAYOUT_COLUMN_KEY, "table_column").agg(
        score.alias("score")
    )


def _abbreviation_score(source_name: Column, target_name: Column) -> Column:
    """Return the fraction of the shorter name's characters found in order in the longer name.

    The result is null unless both names start with the same character.
    """
    min_length, max_length = (
        func(length(source_name), length(target_name)) for func in (least, greatest)
    )
    overlap = try_divide(max_length - levenshtein(source_name, target_name), min_length)
    return when(left(source_name, lit(1)) == left(target_name, lit(1)), overlap)


def _drop_cooccurring_pairs(scores: DataFrame, layout_columns: DataFrame) -> DataFrame:
    """Drop pairs of names that co-occur in any file, since they must be different columns.

    Placeholders for blank headers are checked only within their own layout.
    """
    existing_columns = layout_columns.select(
        "dataset", "layout", col("column_name").alias("table_column")
    )
    scoped = scores.withColumn(
        "scope", when(_is_placeholder(), col("layout")).otherwise(0)
    )
    scoped = materialize(scoped, "scores")
    pair_keys = [*_TARGET_COLUMN_KEY, "column_name", "scope"]
    cooccurring = splittable_join(
        scoped, existing_columns, existing_columns.columns, "left_semi"
    ).select(*pair_keys)
    return splittable_join(scoped, cooccurring.distinct(), pair_keys, "left_anti").drop(
        "scope"
    )


def _select_mutual_best_matches(scores: DataFrame) -> DataFrame:
    """Keep the mutual best matches within each layout, so that the mapping is one-to-one."""
    matches = scores.filter(col("score") >= MIN_SCORE)
    for side in ("column_name", "table_column"):
        window = Window.partitionBy("dataset", "layout", side)
        rank = row_number().over(
            window.orderBy(desc("score"), "column_name", "table_column")
        )
        matches = matches.withColumn("rank", rank).filter(col("rank") == 1).drop("rank")
    return matches
