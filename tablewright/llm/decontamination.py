"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, each represented as a set of word shingles. A
document span of the same length *contains* a window if it has enough of its shingles. If up to
``slack`` shingles may be missing, the span must include at least one of any ``slack + 1``, so only
each window's rarest shingles, its prefix, are joined (Chaudhuri et al., ICDE 2006; Xiao et al.,
WWW 2008).

The corpus is never shuffled. A single scan extracts occurrences of benchmark shingles with a few
words of context, and all later steps operate on those occurrences.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.expressions import let, lower_ascii, merge_spans, or_empty
from tablewright.llm.rows import (
    discard,
    materialise,
    bloom_filter_rows,
    row_key,
    exclude_rejected_docs,
)
from tablewright.operators.skew import salted_join

# A word is a run of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching benchmark windows and flagging documents as contaminated.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches when at least ``containment_percent`` of its shingles occur, each displaced by no
    more positions than the number of shingles allowed to be missing; 100 requires an exact match.
    A document is contaminated when matched windows cover at least ``hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    containment_percent: int = 100
    hit_percent: int = 5

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.window_words:
            raise ValueError(
                "a shingle has at least one word and at most those of a window"
            )
        if not 0 < self.containment_percent <= 100:
            raise ValueError("containment_percent must be from 1 to 100")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Compare ``docs`` (doc_id, text) with ``benchmark`` (item_id, text), ignoring ASCII case.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, the word ``spans`` covered by
    matched windows, the matched word count ``n_hit``, sorted ``item_ids`` and ``contaminated``.

    Null or empty text has no words and matches nothing. Rows with null or duplicate ids are
    evaluated independently on their own text. Duplicate items count once; items with a null id
    contribute matches but are omitted from ``item_ids``. An empty benchmark flags no documents.
    Other columns are ignored.
    """
    n_words = F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN)).cast("bigint")
    word_counts = docs.select(row_key(docs).alias("key"), n_words.alias("n_words"))
    return word_counts.join(_find_matches(docs, benchmark, rule), "key", "left").select(
        "key.doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by ``detect_contamination``, preserving all columns."""
    return exclude_rejected_docs(
        docs, _find_matches(docs, benchmark, rule).where("contaminated")
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document that matches at least one benchmark window."""
    windows = materialise(_build_windows(benchmark, rule))
    shingles = materialise(
        _build_shingles(windows.rows, rule), widths=F.collect_set("width")
    )
    occurrences = materialise(
        _find_shingle_occurrences(
            docs, shingles.rows, sorted(shingles.measures["widths"]), rule
        )
    )
    prefixes = materialise(_select_prefix_shingles(shingles.rows, occurrences.rows))
    matches = materialise(
        _verify_candidates(_generate_candidates(occurrences.rows, prefixes.rows))
    )
    discard(shingles, occurrences, prefixes)

    doc_window_pairs = matches.rows.select("key", "window").distinct()
    matched_items = (
        salted_join(
            doc_window_pairs, windows.rows, ["window"], "inner", identity=["key"]
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_hit = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return (
        matches.rows.groupBy("key")
        .agg(
            F.max("n_words").cast("bigint").alias("n_words"),
            F.collect_set(F.struct("start", "end")).alias("spans"),
        )
        .withColumn("spans", merge_spans(F.col("spans")))
        .withColumn("n_hit", n_hit.cast("bigint"))
        .withColumn(
            "contaminated", 100 * F.col("n_hit") >= rule.hit_percent * F.col("n_words")
        )
        .drop("n_words")
        .join(matched_items, "key")
    )


def _extract_words(text_col: str) -> Column:
    return F.regexp_extract_all(lower_ascii(or_empty(text_col)), F.lit(WORD_PATTERN), 0)


def _explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer in ``[first, last]``, or no rows if ``first > last``."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def _shingle_at(position_col: str) -> Column:
    return F.xxhash64(F.slice("words", F.col(position_col) + 1, F.col("width")))


def _build_windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    last_start = F.greatest(F.size("words") - rule.window_words, F.lit(0))
    window = F.array_join(F.slice("words", F.col("start") + 1, rule.window_words), " ")
    return (
        benchmark.select("item_id", _extract_words("text").alias("words"))
        .withColumn("start", _explode_range(F.lit(0), last_start))
        .select("item_id", window.alias("window"))
        .where(F.col("window") != "")
        .distinct()
    )


def _build_shingles(windows: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return the shingles of each distinct window, with their ``offset`` and ``width``."""
    last_offset = F.col("size") - F.col("width")
    slack = F.floor((last_offset + 1) * (100 - rule.containment_percent) / 100)
    return (
        windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn("size", F.size("words"))
        .withColumn("width", F.least("size", F.lit(rule.shingle_words)))
        .withColumn("slack", slack.cast("int"))
        .withColumn("offset", _explode_range(F.lit(0), last_offset))
        .withColumn("shingle", _shingle_at("offset"))
        .drop("words")
    )


def _find_shingle_occurrences(
    docs: DataFrame, shingles: DataFrame, widths: list[int], rule: ContaminationRule
) -> DataFrame:
    """Find benchmark shingles in ``docs``, with enough context to cover any enclosing window."""
    width = F.col("width")
    position = F.col("position")
    doc_shingles = (
        docs.select(row_key(docs).alias("key"), _extract_words("text").alias("words"))
        .withColumn("width", F.explode(F.lit(widths).cast("array<int>")))
        .withColumn("position", _explode_range(F.lit(0), F.size("words") - width))
        .withColumn("shingle", _shingle_at("position"))
    )
    # A shingle shorter than shingle_words is an entire item, so it needs no context.
    margin = F.when(width == rule.shingle_words, rule.window_words - width).otherwise(0)
    start = F.greatest(position - margin, F.lit(0))
    return bloom_filter_rows(doc_shingles, shingles, "shingle").select(
        "key",
        "position",
        "shingle",
        F.size("words").alias("n_words"),
        start.alias("context_start"),
        F.slice("words", start + 1, position + width + margin - start).alias("context"),
    )


def _select_prefix_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's ``slack + 1`` rarest shingles, then drop any absent from the corpus."""
    frequencies = occurrences.groupBy("shingle").count()
    with_counts = salted_join(
        shingles, frequencies, ["shingle"], "left", identity=["window"]
    )
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        with_counts.withColumn("rank", F.row_number().over(by_frequency))
        .where((F.col("rank") <= F.col("slack") + 1) & F.col("count").isNotNull())
        .drop("rank", "count")
    )


def _generate_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Generate start positions where a window fits the document and covers its prefix shingle."""
    position = F.col("position")
    size = F.col("size")
    slack = F.col("slack")
    aligned_start = position - F.col("offset")
    min_start = F.greatest(
        aligned_start - slack, position + F.col("width") - size, "context_start"
    )
    max_start = F.least(aligned_start + slack, position, F.col("n_words") - size)
    return (
        salted_join(
            occurrences, prefixes, ["shingle"], "inner", identity=["key", "position"]
        )
        .where(F.col("n_words") >= size)
        .withColumn("start", _explode_range(min_start, max_start))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the candidates that contain their window, comparing words rather than hashes."""
    start, size, width, slack = map(F.col, ("start", "size", "width", "slack"))

    def to_shingles(words: Column) -> Column:
        offsets = F.sequence(F.lit(1), size - width + 1)
        return let(
            words,
            lambda array: F.transform(offsets, lambda i: F.slice(array, i, width)),
        )

    def count_missing(doc_shingles: Column) -> Column:
        def is_missing(shingle: Column, offset: Column) -> Column:
            min_offset = F.greatest(offset - slack, F.lit(0))
            nearby_shingles = F.slice(
                doc_shingles, min_offset + 1, offset + slack + 1 - min_offset
            )
            return ~F.array_contains(nearby_shingles, shingle)

        return F.size(F.filter(to_shingles(F.split("window", " ")), is_missing))

    candidate_words = F.slice("context", start - F.col("context_start") + 1, size)
    return candidates.where(
        let(to_shingles(candidate_words), count_missing) <= slack
    ).select("key", "n_words", "window", "start", (start + size).alias("end"))
