import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearloci.llm import language_id, ngrams, queries, web
from nearloci.llm.language_id import identify_languages, train_text_model
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    ngram_hash,
    make_edge_case_rows,
    make_prose,
    read_rows,
)
from tests.support import to_multiset, make_df


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (n, make_prose(rng, 900, lang), lang) for n, lang in enumerate([*LANGUAGES] * 9)
    ]
    return train_text_model(documents(spark, rows))


def collect_predictions(docs, model, **kwargs):
    predictions = identify_languages(
        docs, model, F.col("lang"), F.col("source"), **kwargs
    )
    return {row.doc_id: row for row in predictions.collect()}


def test_identifies_held_out_languages_from_text_alone(spark, sample_folder):
    docs = queries.read_table(spark, sample_folder, "documents")
    model = train_text_model(docs.where(~queries.is_held_out()))
    predictions = identify_languages(
        docs.where(queries.is_held_out()), model, carry=["lang"]
    ).collect()
    assert (
        np.mean([row.kept and row.language == row.lang for row in predictions]) >= 0.98
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rng = random.Random(2)
    # "in" is equally frequent in the synthetic English and German texts.
    rows = [
        (1, "in", "de-AT", "a.org"),
        (2, "in", "EN", "b.org"),
        (3, "in", None, "x.de"),
        (4, "in", None, "x.co.uk"),
    ]
    rows += [
        (5, "in", None, "www.one.com"),
        (6, "in", None, "new.one.com"),
        (7, "in", None, "new.two.com"),
    ]
    rows += [
        (8, make_prose(rng, 60, "fr"), "de", "y.de"),
        (9, "Жил был ёж, и он шёл через тёмный лес", "en", "c.org"),
    ]
    rows += [
        (
            100 + n,
            make_prose(rng, 40, "de"),
            None,
            f"{['www', 'm', 'blog'][n % 3]}.one.com",
        )
        for n in range(12)
    ]
    rows += [
        (
            200 + n,
            make_prose(rng, 40, "en"),
            None,
            f"{['www', 'm', 'blog'][n % 3]}.two.com",
        )
        for n in range(90)
    ]
    predictions = collect_predictions(
        documents(spark, rows), model, wanted=["de", "en"]
    )
    assert [predictions[n].language for n in range(1, 10)] == [
        "de",
        "en",
        "de",
        "en",
        "de",
        "de",
        "en",
        "fr",
        "und",
    ]
    assert predictions[5].prior > predictions[6].prior
    assert [predictions[n].kept for n in (1, 8, 9, 100, 200)] == [
        True,
        False,
        False,
        True,
        True,
    ]


def test_priors_use_hierarchical_smoothing(spark, model):
    rng = random.Random(3)
    hosts = [
        ("de", "a.one.com"),
        ("de", "a.one.com"),
        ("de", "a.one.com"),
        ("en", "b.one.com"),
        ("en", "two.com"),
    ]
    rows = [
        (n, make_prose(rng, 99, lang), None, host)
        for n, (lang, host) in enumerate(hosts)
    ]
    predictions = collect_predictions(documents(spark, rows), model)
    # The German prior at each level: leave-one-out votes plus four pseudocounts distributed as in the parent level.
    corpus_prior = (0.25 + 1) / (1 + 4)
    domain_prior = (0 + 4 * corpus_prior) / (1 + 4)
    host_prior = (0 + 4 * domain_prior) / (1 + 4)
    assert predictions[0].prior == pytest.approx((2 + 4 * host_prior) / (2 + 4))


def naive_buckets(text):
    letters = " ".join(
        "".join(char if char.isalpha() else " " for char in text.lower()).split()
    )
    return [
        ngram_hash(f" {letters} "[i : i + n]) >> 16
        for n in (2, 4)
        for i in range(len(letters) + 3 - n)
    ]


def naive_likelihood(text, examples):
    counts = Counter(
        bucket for example in examples for bucket in naive_buckets(example)
    )
    smoothing = max((len(counts) + 1) / (counts.total() + len(counts) + 1), 0.02)
    ratios = (
        smoothing + (1 - smoothing) * counts[bucket] / max(counts.total(), 1) * 2**16
        for bucket in naive_buckets(text)
    )
    return math.prod(ratios) ** (1 / 6)


def test_posteriors_match_naive_computation_across_chunks_and_language_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(ngrams, "PIECE_CHARS", 5)
    monkeypatch.setattr(language_id, "LANGUAGES_AT_ONCE", 2)
    rng = random.Random(4)
    languages = ["de", "en", "fr", "und"]
    rows = [
        (n, make_prose(rng, 2, lang).upper() + "  1", lang, "one.org")
        for n, lang in enumerate([*LANGUAGES] * 5)
    ]
    docs = documents(spark, rows).coalesce(1)
    predictions = collect_predictions(
        docs, train_text_model(docs), trained_as=F.col("lang")
    )

    def get_other_texts(row, lang):
        return [other[1] for other in rows if other[2] == lang and other is not row]

    votes = np.array(
        [
            [naive_likelihood(row[1], get_other_texts(row, lang)) for lang in languages]
            for row in rows
        ]
    )
    votes /= votes.sum(axis=1, keepdims=True)
    # With a single host, its parent levels propagate the corpus prior unchanged.
    corpus_prior = (votes.mean(axis=0) + 1) / (1 + len(languages))
    for row, vote in zip(rows, votes):
        joint = (
            vote
            * (votes.sum(axis=0) - vote + 4 * corpus_prior)
            * [27 if lang == row[2] else 1 for lang in languages]
        )
        assert predictions[row[0]].language == languages[joint.argmax()]
        assert predictions[row[0]].confidence == pytest.approx(
            joint.max() / joint.sum(), rel=1e-4
        )


def test_language_ties_are_broken_alphabetically(spark):
    text = make_prose(random.Random(5), 50)
    tied_model = train_text_model(documents(spark, [(1, text, "nn"), (2, text, "nb")]))
    prediction = collect_predictions(documents(spark, [(3, text, None)]), tied_model)[3]
    assert (prediction.language, prediction.confidence, prediction.kept) == (
        "nb",
        pytest.approx(0.5),
        False,
    )


def test_nav_and_footer_text_is_removed_only_for_closed_elements(spark):
    pages = {
        "<nav-bar>Menu</nav-bar><p>article</p><footer-links>": "Menuarticle",
        "<nav class=x>Menu<p>article</p>": "Menuarticle",
        "<nav>a<NAV>Menu</nav >b<footer>end</footer><style-guide>c": "abc",
        "<nav>" * 20_000 + "article": "article",
    }
    text = F.replace(web.extract_visible_text(F.col("html")), F.lit(" "))
    assert (
        dict(make_df(spark, zip(pages), "html string").select("html", text).collect())
        == pages
    )


def test_every_edge_case_row_gets_a_prediction(odd_docs):
    predictions = identify_languages(
        odd_docs, train_text_model(odd_docs), F.col("lang"), F.col("source")
    ).collect()
    assert to_multiset((row.doc_id,) for row in predictions) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    by_id = {row.doc_id: row for row in predictions}
    assert all(
        by_id[n].text_language is None and not by_id[n].kept for n in (30, 31, 32, 35)
    )
    assert [by_id[n].language for n in (38, 39, 40, 50) if by_id[n].kept] == [
        "en",
        "en",
        "de",
        "en",
    ]


def test_language_is_undetermined_without_training_labels(spark, no_docs):
    model = train_text_model(no_docs)
    assert not collect_predictions(no_docs, model)
    assert collect_predictions(documents(spark, [(1, "some text")]), model)[1][2:] == (
        "und",
        1.0,
        1.0,
        "und",
        False,
    )


def test_extracts_text_language_and_url_parts_from_pages(spark):
    html = """<HTML data-lang=xx xml:lang='pt-BR'><style>p{}</style><script>"</p>"</script>"""
    html += "<nav>m</nav>a<!-- > -->&amp;<b>b"
    meta = (
        """<meta content="fr" http-equiv="Content-Language">1 < 2<script>never closed"""
    )
    rows = [
        ("https://me@WWW.Shop.example.co.uk.:80/a@b", html),
        ("localhost?x", meta),
        (None, None),
        ("", ""),
    ]
    html = F.col("html")
    host = web.extract_host(F.col("url"))
    text = F.replace(web.extract_visible_text(html), F.lit(" "))
    columns = (
        text,
        web.primary_language(web.extract_html_language(html)),
        host,
        web.extract_registered_domain(host),
        web.extract_tld(host),
    )
    assert to_multiset(
        make_df(spark, rows, "url string, html string").select(*columns)
    ) == to_multiset(
        [
            ("ab", "pt", "www.shop.example.co.uk", "example.co.uk", "uk"),
            ("1<2", "fr", "localhost", "localhost", None),
            (None, None, None, None, None),
            ("", None, None, None, None),
        ]
    )


def test_query_covers_all_pages_and_documents(spark, sample_folder):
    # Each page's URL path contains its language; the operator doesn't read the path.
    expected = {
        (None, row[0]): row[1].split("/")[3]
        for row in read_rows(sample_folder, "pages")
    }
    expected |= {
        (row[0], None): row[2] for row in read_rows(sample_folder, "documents")
    }
    predictions = queries.language_id(spark, sample_folder).collect()
    assert len(predictions) == len(expected)
    assert (
        np.mean(
            [
                row.kept and row.language == expected[row.doc_id, row.page_id]
                for row in predictions
            ]
        )
        >= 0.99
    )
