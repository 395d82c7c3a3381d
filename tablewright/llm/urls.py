"""Allow or block pages by URL using explicit rules, falling back to a trained classifier.

Host and path names are segmented into words ("bestcasinobonus" into best, casino, bonus) and
scored with multinomial naive Bayes. The model is trained on the crawl itself: hosts whose names
contain a seed word are labelled as blocked, so it learns the words that co-occur with the seeds.
"""

from collections.abc import Sequence
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.expressions import lower_ascii, or_empty
from tablewright.llm.rows import discard, materialise
from tablewright.llm.segmentation import segment_names
from tablewright.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, pharmacy spam, adult content, abuse and advertising hosts.
SEED_WORDS = (
    *(
        "bets",
        "betting",
        "casino",
        "gambling",
        "jackpot",
        "lottery",
        "poker",
        "roulette",
    ),
    *("cialis", "pills", "steroids", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("keygen", "malware", "phishing", "spam", "warez"),
    *("ads", "adserver", "popunder"),
)

# Pseudo-count for seed words, so the segmenter recognises them even if no page contains them.
SEED_COUNT = 100
SMOOTHING = 0.1

# Matches a run of letters. Runs over the DNS label length limit are split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"
# Matches a word in body text. URLs and email addresses are excluded; otherwise every name would
# enter the vocabulary and never be split.
_PROSE_WORD_PATTERN = r"(?<![\p{L}.@/])\p{L}++(?![.@]\p{L})"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages_df: DataFrame,
    vocabulary_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify ``pages_df`` (page_id, url), segmenting names with ``vocabulary_df`` (word, count).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` or null, the ``verdict``
    and the model's ``block_log_odds``, which determines the verdict when no rule matches. Block
    takes precedence among rules of equal length; a URL with log odds of exactly 0 is allowed.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Log odds are
    null, which defaults to allow, if the URL has no words or no host in the crawl contains a seed
    word. Rows with null or duplicate ids are preserved. Other columns are ignored.
    """
    url = or_empty("url")
    parsed_df = pages_df.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    log_odds_df = _compute_block_log_odds(
        parsed_df.select("host", "path").distinct(), vocabulary_df, seed_words
    )
    model_verdict = F.when(F.col("block_log_odds") > 0, BLOCK).otherwise(ALLOW)
    return (
        salted_join(parsed_df, log_odds_df, ["host", "path"], "left")
        .withColumn("fitting", _match_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.get("fitting", 0).alias("rule"),
            F.coalesce(F.get("fitting", 1), model_verdict).alias("verdict"),
            "block_log_odds",
        )
    )


def build_page_vocabulary(pages_df: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` and its ``count`` in the pages' ``html``, ignoring tags."""
    text = F.lower(F.regexp_replace("html", "<[^<>]*+>", " "))
    words = F.explode(F.regexp_extract_all(text, F.lit(_PROSE_WORD_PATTERN), 0))
    return pages_df.select(words.alias("word")).groupBy("word").count()


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``[host + path, verdict]`` for the longest matching rule, or null if none matches."""
    if unknown_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts {sorted(unknown_verdicts)}")
    dotted_host = F.concat(F.lit("."), "host")
    matched_rule = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r), reverse=True):
        is_match = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        matched_rule = matched_rule.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    return matched_rule


def _compute_block_log_odds(
    urls_df: DataFrame, vocabulary_df: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Compute ``block_log_odds`` for each distinct ``host`` and ``path`` pair containing words."""
    url_parts = F.create_map(F.lit(True), "host", F.lit(False), "path")
    names = materialise(
        urls_df.select("host", "path", F.explode(url_parts).alias("in_host", "text"))
        .withColumn(
            "name",
            F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_NAME_PATTERN), 0)),
        )
        .drop("text")
    )
    seeds_df = urls_df.sparkSession.range(1).select(
        F.explode(F.lit(list(seed_words)).cast("array<string>")), F.lit(SEED_COUNT)
    )
    segmented_df = segment_names(
        names.rows, vocabulary_df.select("word", "count").union(seeds_df)
    )
    words = materialise(
        salted_join(
            names.rows, segmented_df, ["name"], "inner", identity=["host", "path"]
        ).select("host", "path", "in_host", F.explode("words").alias("word"))
    )
    prior, weights_df = _fit_naive_bayes(words.rows, seed_words)
    # Sum as decimals so that verdicts do not depend on the order of summation.
    log_odds = F.sum(F.col("weight").cast("decimal(18,9)")).cast("double") + prior
    url_scores = materialise(
        salted_join(
            words.rows, weights_df, ["word"], "inner", identity=["host", "path"]
        )
        .groupBy("host", "path")
        .agg(log_odds.alias("block_log_odds"))
    )
    discard(names, words)
    return url_scores.rows


def _fit_naive_bayes(
    words_df: DataFrame, seed_words: Sequence[str]
) -> tuple[Column, DataFrame]:
    """Return the prior log odds of blocking and the log-likelihood ratio (``weight``) per ``word``.

    Each host is one training example with deduplicated words, so large sites cannot dominate.
    """
    is_seed = F.col("in_host") & F.col("word").isin(list(seed_words))
    host_labels = materialise(
        words_df.groupBy("host").agg(F.bool_or(is_seed).alias("blocked")),
        blocked=F.count_if("blocked"),
    )
    host_words_df = words_df.select("host", "word").distinct()
    word_counts = materialise(
        salted_join(
            host_words_df, host_labels.rows, ["host"], "inner", identity=["word"]
        )
        .groupBy("word")
        .agg(
            F.count_if("blocked").alias(BLOCK),
            F.count_if(~F.col("blocked")).alias(ALLOW),
        ),
        block=F.sum(BLOCK),
        allow=F.sum(ALLOW),
    )
    host_labels.discard()
    class_totals = {
        verdict: (word_counts.measures[verdict] or 0) + 1 for verdict in (BLOCK, ALLOW)
    }

    def log_likelihood(verdict: str) -> Column:
        # Scale smoothing by class size so that rare words do not favour the minority class.
        pseudo_count = SMOOTHING * class_totals[verdict] / min(class_totals.values())
        return F.log(
            (F.col(verdict) + pseudo_count)
            / (class_totals[verdict] + pseudo_count * word_counts.count)
        )

    n_blocked = host_labels.measures["blocked"]
    prior = log(n_blocked / (host_labels.count - n_blocked + 1)) if n_blocked else None
    weight = log_likelihood(BLOCK) - log_likelihood(ALLOW)
    return F.lit(prior).cast("double"), word_counts.rows.select(
        "word", weight.alias("weight")
    )
