"""Tests for language identification. Both languages and all pages are synthetic."""

import random

import pytest

from ebbcast.llm import jobs
from ebbcast.llm.language_id import identify_languages
from ebbcast.llm.language_model import LanguageModel
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, run_corpus_sql
from tests.support import get_test_data_dir, collect_sorted_rows

SYLLABLES = {
    "de": ["sch", "ung", "keit", "ö", "ber"],
    "fr": ["eau", "oi", "que", "é", "ment"],
}


def text(lang, n_words=30):
    rng = random.Random(n_words)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, text("de", 500), "de"),
        (2, text("fr", 500), " FR"),
        (3, None, "de"),
        (4, "abc", None),
    ]
    return LanguageModel.fit(make_corpus_df(spark, "documents", rows))


def test_falls_back_through_signals_in_priority_order(spark, model):
    def make_page(lang, declared_lang=None):
        return f'<html lang="{declared_lang or lang}"><body><p>{text(lang)}</p>'

    background = [("http://de.site.com/", make_page("de"))] * 20 + [
        ("http://fr.site.com/", make_page("fr"))
    ] * 8
    background += [("http://www.autre.org/", make_page("fr"))] * 8
    boilerplate = f"<script>{text('de', 300)}</script><nav>{text('de', 300)}</nav>"
    cases = {
        "text against markup and host": (
            "http://de.site.com/",
            make_page("fr", "de"),
            "fr",
        ),
        "text against boilerplate": (
            "http://new.com/",
            boilerplate + text("fr", 9),
            "fr",
        ),
        "the end of a long text": (
            "http://new.com/",
            "1 " * 600_000 + text("fr"),
            "fr",
        ),
        "markup": ("http://other.net/", "<HTML xml:lang='fr-CA'>42", "fr"),
        "meta markup": (
            None,
            '<meta content="fr" http-equiv="Content-Language">',
            "fr",
        ),
        "host against domain": ("http://me@FR.site.com:80/x", "", "fr"),
        "domain": ("http://blog.site.com/", '<html lang="zz">', "de"),
        "learnt suffix": ("http://unknown.org/", None, "fr"),
        "country suffix": ("http://unknown.fr/", None, "fr"),
        "corpus": (None, None, "de"),
    }
    rows = [
        (page_id, url, markup)
        for page_id, (url, markup, _) in enumerate(cases.values())
    ]
    rows += [(None, *page) for page in background] + [
        (99, url, None) for url in EDGE_CASE_TEXTS
    ]
    result = identify_languages(make_corpus_df(spark, "pages", rows), model).collect()
    by_id = {row.page_id: row for row in result}
    assert len(result) == len(rows) and all(
        0.5 <= row.confidence <= 1 for row in result
    )
    assert {name: by_id[page_id].lang for page_id, name in enumerate(cases)} == {
        name: lang for name, (_, _, lang) in cases.items()
    }
    assert (by_id[0].declared_lang, by_id[0].text_lang, by_id[0].prior_lang) == (
        "de",
        "fr",
        "de",
    )
    assert by_id[5].text_lang is None


def test_strips_only_closed_boilerplate_elements(spark, model):
    article, menu = text("fr"), text("de", 300)
    markups = [
        *(
            f"<{tag} class='top'>ber<p>{article}</p>"
            for tag in ("nav", "aside", "footer")
        ),
        *(
            f"<{tag}>ber</{tag}>{article}"
            for tag in ("nav-bar", "script-box", "style-guide")
        ),
        f"<nav/>{article}",
        f"<nav-bar>{article}</nav-bar><nav>{menu}</nav>",
        f"<nav>ber<p>{article}</p><nav>{menu}</nav>",
        f"<nav>{article}<script>'</nav>'</script><!-- </nav> -->",
        f"<ASIDE\nid=a><aside>ber</aside>{menu}</Aside >{article}",
        f"<footer><nav>{menu}</footer>{article}</nav>",
        "<nav>" * 100_000 + article,
        f"{article}<script type=module>{menu}",
    ]
    pages = make_corpus_df(
        spark,
        "pages",
        [(page_id, None, markup) for page_id, markup in enumerate(markups)],
    )
    actual = collect_sorted_rows(
        identify_languages(pages, model), "page_id", "text_lang"
    )
    assert actual == [(page_id, "fr") for page_id in range(len(markups))]


def test_prior_excludes_own_page_and_ties_resolve_to_first_language(spark, model):
    pages = make_corpus_df(spark, "pages", [(1, "http://alone.com/", text("fr"))])
    assert collect_sorted_rows(
        identify_languages(pages, model), "lang", "prior_lang"
    ) == [("fr", "de")]


def test_unknown_language_is_undetermined_and_does_not_affect_priors(spark, model):
    unknown_lang_page = '<html lang="fr">' + "Это другой язык. " * 30 + text("fr", 2)
    rows = [(1, "http://a.com/", unknown_lang_page)] * 30 + [
        (2, "http://a.com/", text("de"))
    ]
    pages = make_corpus_df(spark, "pages", [*rows, (3, "http://a.com/", None)])
    result = identify_languages(pages, model)
    assert set(collect_sorted_rows(result, "page_id", "lang", "text_lang")) == {
        (1, "und", "und"),
        (2, "de", "de"),
        (3, "de", None),
    }


def test_groups_hosts_by_registrable_domain_and_keeps_ip_addresses_separate(
    spark, model
):
    known_hosts = {
        "www.gross.co.uk": ("de", 40),
        "www.petit.co.uk": ("fr", 9),
        "10.0.2.1": ("fr", 20),
    }
    query_hosts = ["blog.petit.co.uk", "new.co.uk", "10.0.2.1", "192.0.2.1", "[::1]"]
    query_hosts.append("x" * 500_000 + ".a.b")
    rows = [
        (page_id, f"http://{host}/", None) for page_id, host in enumerate(query_hosts)
    ]
    for host, (lang, n_pages) in known_hosts.items():
        rows += [(None, f"http://{host}/", text(lang))] * n_pages
    result = identify_languages(make_corpus_df(spark, "pages", rows), model).filter(
        "page_id >= 0"
    )
    expected = ["fr", "de", "fr", "de", "de", "de"]
    assert collect_sorted_rows(result, "page_id", "lang") == list(enumerate(expected))


def test_handles_empty_input_and_untrained_model(spark, model):
    assert identify_languages(make_corpus_df(spark, "pages", []), model).count() == 0
    untrained = LanguageModel.fit(make_corpus_df(spark, "documents", []))
    result = identify_languages(
        make_corpus_df(spark, "pages", [(1, "http://a.de/", "text")]), untrained
    )
    assert collect_sorted_rows(result, "page_id", "lang", "confidence") == [
        (1, None, None)
    ]


def test_job_matches_held_out_language_labels_in_url_path(spark):
    data_dir = get_test_data_dir("sf0.01")
    expected = run_corpus_sql(
        "SELECT page_id, split_part(url, '/', 4) FROM pages", data_dir
    )
    result = collect_sorted_rows(
        jobs.detect_page_languages(spark, data_dir), "page_id", "lang", "text_lang"
    )
    n_correct_combined, n_correct_text_only = (
        sum(row[i] == expected_row[1] for row, expected_row in zip(result, expected))
        for i in (1, 2)
    )
    assert n_correct_combined >= n_correct_text_only >= 0.97 * len(expected)
