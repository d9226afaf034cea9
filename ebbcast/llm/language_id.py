"""Language identification for web pages, combining text, markup, URL and related pages.

By Bayes' rule the posterior is proportional to

    P(text | language) * P(declared language | language) * P(language | suffix, domain, host).

The last two factors are estimated from the corpus by summing the text-only posteriors. The prior is
smoothed hierarchically: first the whole corpus and the suffix's country, then the suffix, domain
and host. Each level excludes the pages counted at the next level, and a page never contributes to
its own prior. An extra hypothesis covers pages in an unknown language. Each page's contribution to
the sums is weighted by the probability that its text is in a known language.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbcast.llm.batches import Columns, map_slices
from ebbcast.llm.columns import extract_host, let, coalesce_empty
from ebbcast.llm.language_model import LanguageModel
from ebbcast.llm.skew import SaltedGroups
from ebbcast.sources.workspace import materialise

# Country-code TLDs where each language is dominant.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# The ISO 639 code for an undetermined language, and its prior odds relative to the known languages.
UNDETERMINED = "und"
_UNDETERMINED_ODDS = 0.001

# Public second-level labels under country-code TLDs, so "a.co.uk" counts as its own domain.
_REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)
# An IP address shares no domain or suffix with other hosts.
_NUMERIC_HOST = r"^[0-9.]+$|^\[.*"
_HOST_LEVEL_PATTERNS = {
    "domain": rf"{_NUMERIC_HOST}|(?<![^.])[^.]*+(\.({'|'.join(_REGISTRY_LABELS)})\...|\.[^.]*+)?$",
    "suffix": rf"{_NUMERIC_HOST}|(?<![^.])[^.]*+$",
}

# Weight of each level's prior, in pages, relative to the counts observed at the level below.
_PRIOR_PSEUDOCOUNT = 5.0
# Prior odds multiplier for the language indicated by a country suffix or language declaration.
_HINT_ODDS = 10.0

_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?\s*([a-z]+)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?\s*([a-z]+)""",
)

# Scripts, styles and comments. As in a browser, an unclosed one extends to the end of the page.
_NON_TEXT_PATTERN = "|".join(
    [
        *(rf"<{tag}[\s/>].*?(</{tag}\s*>|$)" for tag in ("script", "style")),
        r"<!--.*?(-->|$)",
    ]
)
# Tags for boilerplate that a site repeats on every page, regardless of the page's language.
_BOILERPLATE_TAG = re.compile(r"(?ai)<(/?)(nav|aside|footer)(?:[\s/][^<>]*)?>")


def _strip_boilerplate(markup: str) -> str:
    """Remove boilerplate elements that have a matching end tag, including their contents."""
    leading_text, *parts = _BOILERPLATE_TAG.split(markup)
    stack = [("", leading_text)]
    open_counts = Counter()
    for is_end_tag, tag, text_after in zip(
        parts[::3], map(str.lower, parts[1::3]), parts[2::3]
    ):
        if is_end_tag:
            depth = open_counts[tag]
            while depth and open_counts[tag] == depth:
                open_counts[stack.pop()[0]] -= 1
        opened_tag = "" if is_end_tag else tag
        open_counts[opened_tag] += 1
        stack.append((opened_tag, text_after))
    return " ".join(text for _, text in stack)


def _compute_text_log_likelihoods(
    batch: pa.RecordBatch, model: LanguageModel
) -> Columns:
    without_code = pc.replace_substring_regex(
        batch["html"], f"(?is){_NON_TEXT_PATTERN}", " "
    )
    content = pa.array(map(_strip_boilerplate, without_code.to_pylist()), pa.string())
    without_tags = pc.replace_substring_regex(content, "<[^<>]*>", " ")
    visible_text = pa.array(map(html.unescape, without_tags.to_pylist()), pa.string())
    return {"log_likelihood": model.log_likelihoods(visible_text)}


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda total: F.transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _multiply_elementwise(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x * y)


def _dirichlet_posterior_mean(
    prior: Column, observed: Column, excluded: Column
) -> Column:
    """Return the Dirichlet posterior mean given the page counts ``observed - excluded``."""
    counts = F.zip_with(observed, excluded, lambda x, y: F.greatest(x - y, F.lit(0.0)))
    return _normalise_weights(
        F.zip_with(prior, counts, lambda mean, count: _PRIOR_PSEUDOCOUNT * mean + count)
    )


def _hint_weights(
    languages: Sequence[str], is_hinted: Callable[[str], Column]
) -> Column:
    return F.array(
        *(F.when(is_hinted(lang), _HINT_ODDS).otherwise(1.0) for lang in languages)
    )


def _compute_page_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one narrow row per page with its text-only language probabilities.

    ``in_known`` is the probability that the page is in a known language, ``by_text`` is the
    posterior conditional on that, and ``vote`` is their product.
    """
    markup = coalesce_empty("html")
    declared_langs = (
        F.nullif(F.regexp_extract(markup, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    parsed_pages = pages.select(
        "page_id",
        F.regexp_replace(extract_host("url"), r"^.*@|\.?(:\d*)?$", "").alias("host"),
        F.lower(F.coalesce(*declared_langs)).alias("declared_lang"),
        markup.alias("html"),
    )
    schema = "page_id bigint, host string, declared_lang string, log_likelihood array<double>"
    scored_pages = map_slices(
        parsed_pages,
        partial(_compute_text_log_likelihoods, model=model),
        schema,
        sized_by="html",
    )
    likelihood = let(
        F.array_max("log_likelihood"),
        lambda max_value: F.transform(
            "log_likelihood", lambda value: F.exp(value - max_value)
        ),
    )
    is_known_lang = F.col("declared_lang").isin(list(model.languages))
    unknown_odds = _UNDETERMINED_ODDS * F.exp(-F.array_max("log_likelihood"))
    return materialise(
        scored_pages.withColumn("by_text", _normalise_weights(likelihood))
        .withColumn("in_known", 1 / (1 + unknown_odds))
        .withColumn("claim", F.when(is_known_lang, F.col("declared_lang")))
        .drop("log_likelihood")
    ).withColumn("vote", F.transform("by_text", lambda prob: prob * F.col("in_known")))


def _summed(column: str, languages: Sequence[str]) -> Column:
    sums = (
        F.coalesce(F.sum(F.col(column)[i]), F.lit(0.0)) for i in range(len(languages))
    )
    return F.array(*sums).cast("array<double>")


def _array_literal(values: Sequence, element_type: str) -> Column:
    return F.lit(list(values)).cast(f"array<{element_type}>")


def _with_url_prior(evidence: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Add ``prior`` by rolling up votes per host, domain and suffix, using salted joins."""
    by_host = SaltedGroups(evidence.filter("host != ''"), "host", spread_by="page_id")
    hosts = materialise(by_host.agg(_summed("vote", languages).alias("in_host")))
    hosts = hosts.withColumnRenamed("salts", "page_salts")
    for level, pattern in _HOST_LEVEL_PATTERNS.items():
        keyed_hosts = hosts.withColumn(level, F.regexp_extract("host", pattern, 0))
        total = _summed("in_host", languages).alias(f"in_{level}")
        hosts = SaltedGroups(keyed_hosts, level, spread_by="host").with_totals(total)
    pages_with_totals = by_host.join(hosts.withColumnRenamed("page_salts", "salts"))

    corpus_counts = _array_literal(
        evidence.agg(_summed("vote", languages)).first()[0], "double"
    )
    uniform_prior = _normalise_weights(_array_literal([1.0] * len(languages), "double"))
    corpus_prior = _dirichlet_posterior_mean(
        uniform_prior, corpus_counts, F.col("vote")
    )
    country_weights = _hint_weights(
        languages, lambda lang: F.col("suffix").isin(*COUNTRY_SUFFIXES.get(lang, []))
    )
    prior = _normalise_weights(_multiply_elementwise(corpus_prior, country_weights))
    for level, child_level in pairwise(("in_suffix", "in_domain", "in_host", "vote")):
        prior = _dirichlet_posterior_mean(prior, F.col(level), F.col(child_level))
    return pages_with_totals.select(
        *evidence.columns, prior.alias("prior")
    ).unionByName(evidence.filter("host = ''").withColumn("prior", corpus_prior))


def _declared_lang_likelihood(evidence: DataFrame, languages: Sequence[str]) -> Column:
    """Return P(declared language | language) for each candidate language of a page."""
    by_declared_lang = evidence.filter(F.isnotnull("claim")).groupBy("claim")
    observed = dict(by_declared_lang.agg(_summed("vote", languages)).collect())
    n_langs = len(languages)
    prior = (1 + (_HINT_ODDS - 1) * np.eye(n_langs)) / (n_langs - 1 + _HINT_ODDS)
    counts = np.reshape(
        [observed.get(lang, [0.0] * n_langs) for lang in languages], (n_langs, n_langs)
    )
    smoothed = counts + _PRIOR_PSEUDOCOUNT * prior
    lookup_json = json.dumps(
        dict(zip(languages, (smoothed / smoothed.sum(axis=0)).tolist()))
    )
    likelihoods = F.from_json(F.lit(lookup_json), "map<string, array<double>>")[
        F.col("claim")
    ]
    return F.coalesce(likelihoods, _array_literal([1.0] * n_langs, "double"))


def identify_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``lang`` and ``confidence`` for each (page_id, url, html) row.

    Also returns ``host``, ``declared_lang``, ``text_lang`` (text only) and ``prior_lang`` (URL
    only). Pages are not truncated. A page without letters has a null ``text_lang`` and is
    classified from the other signals; a page without a URL uses the corpus prior. Declared
    languages unknown to the model are ignored, and text matching no known language yields "und".
    Ties go to the first language in sorted order. Null and duplicate IDs pass through, and
    duplicate rows are counted separately. A model with no languages yields nulls, and empty input
    yields an empty result.
    """
    languages = model.languages
    evidence = _compute_page_evidence(pages, model)
    likelihood = _multiply_elementwise(
        F.col("by_text"), _declared_lang_likelihood(evidence, languages)
    )
    with_posterior = _with_url_prior(evidence, languages).withColumn(
        "posterior",
        _normalise_weights(_multiply_elementwise(likelihood, F.col("prior"))),
    )

    def argmax_lang(probs_col: str) -> Column:
        index = F.array_position(probs_col, F.array_max(probs_col)) - 1
        return F.get(_array_literal(languages, "string"), index.cast("int"))

    has_text = F.array_max("by_text") > F.array_min("by_text")
    best_known_prob = F.col("in_known") * F.array_max("posterior")
    unknown_prob = 1 - F.col("in_known")
    when_undetermined = F.when(unknown_prob > best_known_prob, UNDETERMINED)
    return with_posterior.select(
        "page_id",
        when_undetermined.otherwise(argmax_lang("posterior")).alias("lang"),
        F.greatest(best_known_prob, unknown_prob).alias("confidence"),
        "host",
        "declared_lang",
        when_undetermined.when(has_text, argmax_lang("by_text")).alias("text_lang"),
        argmax_lang("prior").alias("prior_lang"),
    )
