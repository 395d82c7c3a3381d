"""Redaction of personal data (PII) and of terms that allow re-identification.

Masking an address does not help if a name that only ever appears beside it stays in the text.
Following Sánchez and Batet, "C-sanitized" (JASIST 2016), a term's *disclosure* of an entity is
their pointwise mutual information as a fraction of the entity's information content::

    disclosure = log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for a term that is independent of the entity and 1 for one that identifies it. All
probabilities are estimated from counts over the whole corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.expressions import (
    before,
    let,
    locate_all,
    prefix_scan,
    with_text_slicer,
)
from tablewright.llm.identifiers import DETECTORS, Detector, find_identifiers
from tablewright.llm.rows import discard, materialise, bloom_filter_rows, row_key
from tablewright.operators.skew import salted_join

TERM = r"[\p{L}\p{N}\p{M}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"


def initial(term: Column) -> Column:
    """Generalise a term to its first character followed by ``*``."""
    return F.concat(F.substring(term, 1, 1), F.lit("*"))


@dataclass(frozen=True)
class PrivacyPolicy:
    """PII detectors and disclosure thresholds used for redaction.

    A term co-occurs with an entity when it appears within ``context_chars`` of it. Associating
    the two requires ``min_evidence`` documents with distinct passages; otherwise any rare word
    would appear to identify the one address it happens to occur next to.

    A term whose disclosure is at least ``max_disclosure`` is replaced with the result of
    ``generalise``. If that result's disclosure still reaches ``max_residual``, the term is removed.
    """

    detectors: Sequence[Detector] = DETECTORS
    context_chars: int = 80
    min_evidence: int = 3
    max_disclosure: float = 0.95
    max_residual: float = 0.5
    generalise: Callable[[Column], Column] = initial

    def __post_init__(self):
        if not 0 < self.max_residual <= self.max_disclosure <= 1:
            raise ValueError(
                "thresholds must satisfy 0 < max_residual <= max_disclosure <= 1"
            )


def find_personal_data(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` to redact for each row of ``docs`` (doc_id, text).

    A span has a ``kind`` (the detector's kind, or 'term'), ``start`` and exclusive ``end`` in code
    points, and a ``replacement``. Spans are sorted by start and may overlap, but terms contained
    in an identifier are omitted.

    Null and empty texts have no spans. Rows with null or duplicate ids are searched
    independently. An empty table gives an empty result. Other columns are ignored.
    """
    return _with_spans(docs.select("doc_id", "text"), policy).select(
        "row.doc_id", "spans"
    )


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Redact the spans found by ``find_personal_data``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's replacement. Null texts stay null.
    """
    redacted_text = _replace_spans(F.col("row.text"), F.col("spans"))
    redacted_row = F.col("row").withField("text", redacted_text).alias("row")
    return _with_spans(docs, policy).select(redacted_row).select("row.*")


def find_disclosing_terms(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()
) -> DataFrame:
    """Return each lower-case ``term`` to redact, with its ``disclosure`` and ``replacement``."""
    scores = _compute_disclosure_scores(docs.select("text"), policy)
    terms = scores.where(F.col("disclosure") >= policy.max_disclosure).select(
        F.col("form").alias("term"),
        "disclosure",
        policy.generalise(F.col("form")).alias("form"),
    )
    residuals = scores.withColumnRenamed("disclosure", "residual")
    safe_form = F.when(F.col("residual").isNull(), F.col("form"))
    return (
        salted_join(terms, residuals, ["form"], "left", identity=["term"])
        .where(F.col("term").rlike(rf"\A{TERM}\z"))
        .select(
            "term",
            "disclosure",
            F.coalesce(safe_form, F.lit(REDACTION_PLACEHOLDER)).alias("replacement"),
        )
    )


def _fold_case(text: Column) -> Column:
    """Lower-case the text and normalise sigma, the only letter with context-dependent casing."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(_fold_case(text), F.lit(TERM), 0)


def _explode_term_forms(text: Column, policy: PrivacyPolicy) -> Column:
    """Explode a text into one row per distinct term or term generalisation."""

    def with_generalisations(terms: Column) -> Column:
        return F.array_union(
            terms, F.transform(terms, lambda term: policy.generalise(term))
        )

    return F.explode(
        let(F.array_distinct(_extract_terms(text)), with_generalisations)
    ).alias("form")


def _find_mentions(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each ``entity`` mention with its ``document`` and surrounding ``passage``."""
    text = F.col("text")

    def extract_passages(
        identifiers: Column, slice_text: Callable[..., Column]
    ) -> Column:
        def extract_passage(span: Column) -> Column:
            start = span["start"] - policy.context_chars
            end = span["end"] + policy.context_chars
            passage = slice_text(F.greatest(start, F.lit(0)), end)
            # Drop words at the slice boundaries, since a truncated word is not a term of the text.
            leading_pattern = F.when(start > 0, rf"\A{TERM}").otherwise(r"\A")
            trailing_pattern = F.when(
                slice_text(end, end + 1) != "", rf"{TERM}+\z"
            ).otherwise(r"\z")
            trimmed = F.regexp_replace(
                F.regexp_replace(passage, leading_pattern, ""), trailing_pattern, ""
            )
            return F.struct(span["entity"].alias("entity"), trimmed.alias("passage"))

        return F.transform(identifiers, extract_passage)

    def extract_mentions(identifiers: Column) -> Column:
        return F.when(
            F.size(identifiers) > 0,
            with_text_slicer(
                text, lambda slice_text: extract_passages(identifiers, slice_text)
            ),
        )

    texts_with_id = texts.withColumn("document", F.monotonically_increasing_id())
    identifiers = find_identifiers(text, policy.detectors)
    return texts_with_id.select(
        "document", F.inline(let(identifiers, extract_mentions))
    )


def _compute_disclosure_scores(texts: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return the maximum ``disclosure`` of each term or generalisation (``form``).

    Forms that score below ``policy.max_residual`` are omitted.
    """
    mentions = materialise(_find_mentions(texts, policy))
    hashed_mentions = mentions.rows.withColumn("wording", F.xxhash64("passage"))
    # Duplicate passages count once as evidence, as do passages from the same document.
    doc_count = F.count_distinct("document")
    evidence_count = F.least(doc_count, F.count_distinct("wording"))
    entities = materialise(
        hashed_mentions.groupBy("entity")
        .agg(evidence_count.alias("mentioned"))
        .where(F.col("mentioned") >= policy.min_evidence)
    )
    cooccurrences = materialise(
        salted_join(
            hashed_mentions, entities.rows, ["entity"], "inner", identity=["document"]
        )
        .select(
            "entity",
            "mentioned",
            "document",
            "wording",
            _explode_term_forms(F.col("passage"), policy),
        )
        .groupBy("entity", "mentioned", "form")
        .agg(evidence_count.alias("together"), doc_count.alias("documents"))
        .where(F.col("together") >= policy.min_evidence)
    )
    candidate_forms = bloom_filter_rows(
        texts.select(_explode_term_forms(F.col("text"), policy)),
        cooccurrences.rows,
        "form",
    )
    doc_frequencies = materialise(candidate_forms.groupBy("form").count())

    form_only_count = F.greatest(F.col("count") - F.col("documents"), F.lit(0))
    posterior = F.col("together") / (F.col("together") + form_only_count)
    prior = F.col("mentioned") / (texts.count() + 1)
    scores = materialise(
        salted_join(
            cooccurrences.rows,
            doc_frequencies.rows,
            ["form"],
            "inner",
            identity=["entity"],
        )
        .groupBy("form")
        .agg(F.max(1 - F.log(posterior) / F.log(prior)).alias("disclosure"))
        .where(F.col("disclosure") >= policy.max_residual)
    )
    discard(mentions, entities, cooccurrences, doc_frequencies)
    return scores.rows


def _with_spans(docs: DataFrame, policy: PrivacyPolicy) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its redaction ``spans``."""
    disclosing_terms = materialise(
        find_disclosing_terms(docs, policy).drop("disclosure")
    ).rows
    terms = docs.select(row_key(docs).alias("key"), "text").select(
        "key", F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    candidates = materialise(bloom_filter_rows(terms, disclosing_terms, "term"))
    entries = F.collect_set(F.struct("term", "replacement"))
    replacements = materialise(
        salted_join(
            candidates.rows, disclosing_terms, ["term"], "inner", identity=["key"]
        )
        .groupBy("key")
        .agg(F.map_from_entries(entries).alias("replacements"))
    )
    candidates.discard()
    spans = _find_redaction_spans(F.col("row.text"), F.col("replacements"), policy)
    # Emit the spans from a generator so they are evaluated once, not once per downstream reference.
    return (
        docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
        .join(replacements.rows, "key", "left")
        .select("row", F.explode(F.array(spans)).alias("spans"))
    )


def _find_redaction_spans(
    text: Column, replacements: Column, policy: PrivacyPolicy
) -> Column:
    def build_sortable_span(match: Column, kind: Column, replacement: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(
            kind.alias("kind"), start, end, replacement.alias("replacement")
        )
        is_term = (kind == TERM_KIND).alias("is_term")
        return F.struct(
            start, (-match["end"]).alias("longest"), is_term, span.alias("span")
        )

    def build_identifier_span(match: Column) -> Column:
        return build_sortable_span(
            match, match["kind"], F.format_string("[%s]", F.upper(match["kind"]))
        )

    def build_term_span(match: Column) -> Column:
        replacement = F.try_element_at(replacements, _fold_case(match["value"]))
        return F.when(
            replacement.isNotNull(),
            build_sortable_span(match, F.lit(TERM_KIND), replacement),
        )

    def drop_nested_terms(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, i: Column) -> Column:
                return (span["kind"] != TERM_KIND) | (span["end"] > before(max_ends, i))

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans["end"], F.greatest), filter_spans)

    identifier_spans = F.transform(
        find_identifiers(text, policy.detectors), build_identifier_span
    )
    term_spans = F.array_compact(F.transform(locate_all(text, TERM), build_term_span))
    all_spans = F.concat(
        identifier_spans,
        F.when(replacements.isNotNull(), term_spans).otherwise(F.array()),
    )
    return let(F.sort_array(all_spans)["span"], drop_nested_terms)


def _replace_spans(text: Column, spans: Column) -> Column:
    def redact(slice_text: Callable[..., Column], max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            gap = slice_text(before(max_ends, i), span["start"])
            return F.when(
                span["start"] >= before(max_ends, i), F.concat(gap, span["replacement"])
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], F.greatest)
    redacted = with_text_slicer(
        text, lambda slice_text: let(max_ends, lambda ends: redact(slice_text, ends))
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
