"""URL filtering with explicit rules, falling back to naive Bayes over host and path words.

Each distinct name is segmented once, and each word's weight is computed once. Every table that
grows with the crawl stays in Spark and uses skew-aware joins.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    lit,
    log,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    unhex,
    when,
)

from trialmill.llm.corpus import word_counts
from trialmill.llm.segmentation import segment
from trialmill.operators.joins import lookup_join
from trialmill.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Words typical of advertising, adult, gambling, pill-selling and spam sites. When no labels are
# provided, URLs containing one of them are labelled as blocked for training.
SEED_WORDS = (
    "ads adserver adult bets betting casino escort gambling jackpot payday pills poker porn spam "
    "viagra warez xxx"
).split()

# A sequence of letters. Sequences over the DNS label length limit are split into several matches.
_NAME_PATTERN = r"\p{L}{1,63}"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the host with A-Z lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host part."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null.

    Ties are broken by the longer host, then in favour of the blocking rule.
    """

    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    dotted_host = concat(lit("."), host)
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def build_lexicon(
    df: DataFrame, text: Column, known_words: Sequence[str] = ()
) -> DataFrame:
    """Return each ``word`` with its corpus frequency ``n``, adding one for each known word."""
    counts_df = word_counts(df, text)
    words_df = counts_df.select(
        explode(_extract_names(col("word").cast("string"))).alias("word"), "n"
    )
    known_df = df.sparkSession.createDataFrame(
        pa.table({"word": pa.array(known_words, "string")})
    )
    combined_df = words_df.unionByName(known_df.withColumn("n", lit(1)))
    return combined_df.groupBy("word").agg(F.sum("n").alias("n"))


def classify_urls(
    pages: DataFrame,
    lexicon: DataFrame,
    rules: Sequence[Rule] = (),
    blocked: Column | None = None,
    seed_words: Sequence[str] = SEED_WORDS,
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``log_odds``.

    The classifier is trained on all distinct addresses. ``blocked`` provides the labels, with null
    for unknown; if omitted, addresses containing one of the ``seed_words`` are labelled blocked and
    the rest allowed. If no rule matches, a URL is blocked when ``log_odds`` is positive.
    ``log_odds`` is zero if either class has no examples, or if the URL has no words (e.g. is null).
    Each input row produces one output row, including duplicates; columns other than ``page_id`` and
    ``url`` are ignored.
    """
    address_columns = ["host", "path"]
    parsed_df = pages.select(
        "page_id",
        extract_host(pages["url"]).alias("host"),
        extract_path(pages["url"]).alias("path"),
        (lit(None) if blocked is None else blocked).cast("boolean").alias("label"),
    )
    addresses_df = parsed_df.groupBy(*address_columns).agg(
        F.max("label").alias("label")
    )
    examples_df = _with_words(addresses_df, lexicon)
    if blocked is None:
        seeds = lit(list(seed_words)).cast("array<string>")
        examples_df = examples_df.withColumn("label", arrays_overlap("words", seeds))
    scored_df = _with_log_odds(materialize(examples_df))

    joined_df = lookup_join(
        parsed_df.withColumn("address", _address_key()), scored_df, ["address"], "left"
    )
    rule = match_longest_rule(col("host"), col("path"), rules)
    log_odds = coalesce("log_odds", lit(0.0))
    return joined_df.select(
        "page_id",
        *address_columns,
        rule["rule"].alias("rule"),
        coalesce(rule["verdict"], when(log_odds > 0, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        coalesce("words", array()).alias("words"),
        log_odds.alias("log_odds"),
    )


def _extract_names(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_NAME_PATTERN), 0)


def _address_key() -> Column:
    """Hash host and path into a compact join key, to avoid copying them to every exploded word."""
    return unhex(md5(concat("host", "path")))


def _with_words(addresses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return ``address``, ``label`` and segmented ``words`` for addresses containing a letter."""
    exploded_names = posexplode(_extract_names(concat("host", "path"))).alias(
        "place", "name"
    )
    names_df = materialize(
        addresses.select(_address_key().alias("address"), "label", exploded_names)
    )
    segmented_df = lookup_join(names_df, segment(names_df, lexicon), ["name"])
    sorted_segments = sort_array(collect_list(struct("place", "words")))
    return segmented_df.groupBy("address", "label").agg(
        flatten(sorted_segments["words"]).alias("words")
    )


def _with_log_odds(examples: DataFrame) -> DataFrame:
    """Fit multinomial naive Bayes with add-one smoothing, and score every address with it."""
    label = col("label")
    count_exprs = [count_if(label).alias("bad"), count_if(~label).alias("good")]
    blocked_url_count, allowed_url_count = examples.agg(*count_exprs).first()
    if not blocked_url_count or not allowed_url_count:
        return examples.select("address", "words", lit(0.0).alias("log_odds"))
    tokens_df = examples.select("address", label, explode("words").alias("word"))
    counts_df = materialize(
        tokens_df.filter(label.isNotNull()).groupBy("word").agg(*count_exprs)
    )
    blocked_total, allowed_total, vocab_size = counts_df.agg(
        F.sum("bad"), F.sum("good"), count("*")
    ).first()
    likelihood_ratio = (
        (col("bad") + 1)
        / (blocked_total + vocab_size)
        / ((col("good") + 1) / (allowed_total + vocab_size))
    )
    # Cast to decimal so the sum is deterministic regardless of aggregation order.
    weights_df = counts_df.select(
        "word", log(likelihood_ratio).cast("decimal(12, 9)").alias("weight")
    )
    totals_df = (
        lookup_join(tokens_df, weights_df, ["word"]).groupBy("address").sum("weight")
    )
    log_likelihood_ratio = coalesce(col("sum(weight)").cast("double"), lit(0.0))
    log_odds = (
        log_likelihood_ratio + math.log(blocked_url_count / allowed_url_count)
    ).alias("log_odds")
    return examples.join(totals_df, "address", "left").select(
        "address", "words", log_odds
    )
