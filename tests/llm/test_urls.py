"""Test URL parsing, rule matching, word segmentation and classification. All URLs are synthetic."""

import math
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_rows, collect_tuples
from tests.frames import create_df
from trialmill.llm import jobs, urls
from trialmill.llm.segmentation import best_split, segment

PAGES_SCHEMA = "page_id long, url string"
WORDS = "best casino lucky spin garden book club road roads ads ro city news example org".split()


@pytest.fixture(scope="module")
def lexicon(spark):
    return create_df(spark, [(word, 10) for word in WORDS], "word string, n long")


def test_url_parsing_and_rule_matching(table, lexicon):
    long_host = "ab" * 5000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "http://Example.COM/en/A?x=/#y",
            "example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?u=http://x.net/es/", "example.com", "", None, "allow"),
        ("://É.net/fr/a\nb#c", "É.net", "/fr/a\nb", "net/fr/", "block"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        ("http://net/es/", "net", "/es/", "net/es/", "block"),
        (f"http://{long_host}/1", long_host, "/1", None, "allow"),
    ] * 2
    result_df = urls.classify_urls(
        table([(None, case[0]) for case in cases], PAGES_SCHEMA),
        lexicon,
        jobs.URL_RULES,
    )
    actual = result_df.select("host", "path", "rule", "verdict").collect()
    assert_same_rows(actual, [case[1:] for case in cases])


def test_viterbi_finds_maximum_likelihood_split():
    rng = random.Random(1)
    words = [
        "".join(letters) for size in (1, 2, 3) for letters in product("ab", repeat=size)
    ]
    counts = {word: rng.randint(1, 99) for word in words}
    total = sum(counts.values())

    def likelihood(split: list[str]) -> float:
        return math.prod(counts.get(word, 0) / total for word in split)

    for name in ("".join(rng.choices("ab", k=8)) for _ in range(30)):
        separator_choices = product(["", " "], repeat=len(name))
        splits = [
            "".join(map(str.__add__, name, separators)).split()
            for separators in separator_choices
        ]
        actual = best_split(name, counts, total)
        assert "".join(actual) == name and likelihood(actual) == pytest.approx(
            max(map(likelihood, splits))
        )


def test_segment_keeps_unknown_substrings_and_known_words_intact(
    table, lexicon, as_if_large
):
    names = ["bestcasinoqzxv", "roads", "roads", "qq", "", None]
    names_df = table([(name,) for name in names], "name string")
    expected = {
        "bestcasinoqzxv": ["best", "casino", "qzxv"],
        "roads": ["roads"],
        "qq": ["qq"],
    }
    assert dict(collect_tuples(segment(names_df, lexicon))) == expected


def test_classifier_learns_words_that_cooccur_with_seed_words(
    table, lexicon, as_if_large
):
    hosts = ["luckyspincasino"] * 20 + ["gardenbookclub", "citynews", "bestroads"] * 20
    hosts += ["spinlucky", "newsgarden"]
    pages_df = table(
        [(n, f"https://{host}.example.org/{n}") for n, host in enumerate(hosts)],
        PAGES_SCHEMA,
    )
    blocked_df = (
        urls.classify_urls(pages_df, lexicon)
        .filter("verdict = 'block'")
        .select("page_id")
    )
    assert sorted(collect_tuples(blocked_df)) == [(n,) for n in [*range(20), 80]]


def test_explicit_labels_yield_naive_bayes_log_odds(table, lexicon):
    label_by_url = {
        "lucky-spin/spin": True,
        "book-club/": False,
        "city/news": False,
        "spin/zz": None,
    }
    rows = [(0, f"x://{url}", label) for url, label in label_by_url.items()]
    pages_df = table(rows, f"{PAGES_SCHEMA}, bad boolean")
    blocked = Counter(lucky=1, spin=2)
    allowed = Counter(["book", "club", "city", "news"])
    weights = {
        word: math.log((blocked[word] + 1) / 9 * 10 / (allowed[word] + 1))
        for word in blocked + allowed
    }
    for row in urls.classify_urls(pages_df, lexicon, blocked=col("bad")).collect():
        expected = math.log(1 / 2) + sum(weights.get(word, 0) for word in row.words)
        assert row.words and row.log_odds == pytest.approx(expected)


def test_lexicon_counts_alphabetic_tokens_and_known_words(table):
    texts_df = table([("Book-club, BOOK 7",), (None,)], "text string")
    lexicon_df = urls.build_lexicon(texts_df, col("text"), ["club", "city"])
    assert dict(collect_tuples(lexicon_df)) == {"book": 2, "club": 2, "city": 1}


def test_classifier_handles_empty_input(table):
    pages_df = table([], PAGES_SCHEMA)
    assert (
        urls.classify_urls(pages_df, urls.build_lexicon(pages_df, col("url"))).collect()
        == []
    )


def test_sample_urls_without_matching_rule_are_blocked_only_if_host_has_seed_word(
    spark, sample_dir, tokenizer_dir
):
    unmatched_rows = (
        jobs.url_verdicts(spark, sample_dir).filter("rule IS NULL").collect()
    )
    has_seed_word = [
        any(word in row.host for word in urls.SEED_WORDS) for row in unmatched_rows
    ]
    assert (
        unmatched_rows
        and [row.verdict == "block" for row in unmatched_rows] == has_seed_word
    )
