"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import math
import random
import re
import zlib
from itertools import groupby, product
from string import ascii_lowercase

import numpy as np
import pytest

from ebbcast.llm import jobs
from ebbcast.llm.character_model import (
    WORD_START,
    CharacterModel,
    advance_contexts,
    to_code_points,
)
from ebbcast.llm.deobfuscation import (
    Deobfuscator,
    get_candidate_symbols,
    viterbi_decode,
)
from ebbcast.llm.toxicity import ToxicityModel, deobfuscate_texts, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    generate_text,
    run_corpus_sql,
    words,
)
from tests.support import get_test_data_dir, collect_sorted_rows

INSULTS = ("nitwit", "blockhead", "buffoon")
OBFUSCATED_INSULTS = {
    "n1tw!7": "nitwit",
    "BL0CKH3@D!!": "blockhead",
    "b1ockhead": "blockhead",
    "n i t w i t": "nitwit",
    "n  i  t  w  i  t": "nitwit",
    "nittwit": "nitwit",
    "block head": "blockhead",
    "bl0 ckh ead": "blockhead",
    "n*tw*t": "nitwit",
    "buff**n": "buffoon",
    "n*i*t*w*i*t": "nitwit",
    "bl\u043e\u0441kh\u0435\u03b1d": "blockhead",
    "b.u.f.f.o.o.n": "buffoon",
    "buuuuffffooooon": "buffoon",
    "n 1 t w 1 t b u f f 0 0 n": "nitwit buffoon",
    "ｎｉｔ\u200bｗｉｔ": "nitwit",
    '"Buffoon,nitwit"': "buffoon nitwit",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = []
    labels = [(None, 1, 1), (1, 1, None), (0, 1, 1)]
    for doc_id in range(400):
        tokens, is_toxic = words(rng, 60), doc_id % 4 == 0
        if is_toxic:
            tokens[rng.randrange(60)] = rng.choice(INSULTS)
        docs.append((doc_id, " ".join(tokens)))
        labels.append((doc_id, 1, int(is_toxic)))
    docs += [(1, text) for text in EDGE_CASE_TEXTS]
    return ToxicityModel.fit(
        make_corpus_df(spark, "documents", docs),
        make_corpus_df(spark, "labels", labels),
        200,
    )


def test_restores_obfuscated_words_and_preserves_plain_text(model):
    plain_text = generate_text(random.Random(1), 500)
    restored = Deobfuscator(model.characters).restore(
        [*OBFUSCATED_INSULTS, plain_text, None, "?-."]
    )
    assert restored == [*OBFUSCATED_INSULTS.values(), plain_text, "", ""]


def test_character_counts_are_exact_with_millions_of_distinct_ngrams(spark):
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices(ascii_lowercase, k=20)) for _ in range(80_000)]
    rows = [(i, " ".join(vocabulary[i::8])) for i in range(8)]
    char_model = CharacterModel.fit(make_corpus_df(spark, "documents", rows))
    padded = "".join(f"|     {word} " for word in vocabulary)

    for word in (vocabulary[0][:8], "unseen"):
        context = np.array([WORD_START], np.uint64)
        prefix = " " * 5
        for letter in word:
            prob = 0.15 * 1e-4 + 0.85 * padded.count(letter) / (21 * len(vocabulary))
            for length in range(1, 6):
                next_chars = re.findall(
                    f"(?={prefix[-length:]}([a-z]|(?<! ) ))", padded
                )
                if next_chars:
                    prob = 0.15 * prob + 0.85 * next_chars.count(letter) / len(
                        next_chars
                    )
            symbol = to_code_points(letter)
            assert char_model.costs(context, symbol)[0] == pytest.approx(
                -math.log(prob)
            )
            context = advance_contexts(context, symbol)
            prefix = prefix + letter


def test_viterbi_finds_minimum_cost_path(model):
    def compute_model_cost(text):
        context = np.array([WORD_START], np.uint64)
        total = 0.0
        for symbol in to_code_points(f"{text} " if text else "").reshape(-1, 1):
            total += model.characters.costs(context, symbol)[0]
            context = advance_contexts(context, symbol)
        return total

    rng = random.Random(2)
    spans = ["".join(rng.choices("nittt1!0. ", k=rng.randint(1, 5))) for _ in range(40)]
    for span, decoded in zip(
        spans, viterbi_decode(model.characters, spans, beam=math.inf)
    ):
        runs = [list(run) for _, run in groupby(span)]
        char_features = [
            (c, i > 0, len(run) > 2) for run in runs for i, c in enumerate(run)
        ]
        padded = f"__{span}__"
        lattice = [
            get_candidate_symbols(*features, features[0] in padded[i::4][:2])
            for i, features in enumerate(char_features)
        ]
        channel_costs = {}
        for path in product(*lattice):
            text = " ".join(
                "".join(chr(symbol) for symbol, _ in path if symbol).split()
            )
            channel_costs[text] = min(
                channel_costs.get(text, math.inf), sum(cost for _, cost in path)
            )
        total_costs = {
            text: cost + compute_model_cost(text)
            for text, cost in channel_costs.items()
        }
        assert total_costs[decoded] == pytest.approx(min(total_costs.values()))


def test_detects_single_obfuscated_insult_anywhere_without_false_positives(
    spark, model
):
    rng = random.Random(3)
    toxic = [
        f"{generate_text(rng, 20)} {obfuscated} {generate_text(rng, 20)}"
        for obfuscated in OBFUSCATED_INSULTS
    ]
    toxic.append(generate_text(rng, 300_000) + " n1twit")
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        "x" * 50_000,
        "1a3$" * 5000,
        "a b " * 5000,
    ]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean * 2]
    scores = collect_sorted_rows(
        score_toxicity(make_corpus_df(spark, "documents", rows), model)
    )
    assert len(scores) == len(rows)
    assert all(
        0.8 < score <= 1 if doc_id else 0 <= score < 0.1 for doc_id, score in scores
    )


def test_flags_repeated_stem_but_not_single_occurrence(spark):
    rng = random.Random(4)

    def make_text(n_with_stem):
        return " ".join(
            [*words(rng, 60), *(f"wyx{word}" for word in words(rng, n_with_stem))]
        )

    stem_counts = [5, 1, 1, 0] * 100
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(doc_id, make_text(n)) for doc_id, n in enumerate(stem_counts)],
    )
    labels_df = make_corpus_df(
        spark,
        "labels",
        [(doc_id, 1, int(n > 1)) for doc_id, n in enumerate(stem_counts)],
    )
    repeated_score, single_score = ToxicityModel.fit(docs_df, labels_df).scores(
        [make_text(3), make_text(1)]
    )
    assert repeated_score > 0.8 and single_score < 0.1


def test_detects_toxic_topic_regardless_of_text_length(spark):
    rng = random.Random(5)

    def make_text(n_words, stem_positions):
        tokens = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(n_words)]
        for position in stem_positions:
            tokens[position] = f"wyx{tokens[position]}"
        return " ".join(tokens)

    stem_counts = list(enumerate([5, 1, 1, 0] * 100))
    rows = [
        (doc_id, " ".join([*words(rng, 60), *(f"wyx{word}" for word in words(rng, n))]))
        for doc_id, n in stem_counts
    ]
    labels_df = make_corpus_df(
        spark, "labels", [(doc_id, 1, int(n > 1)) for doc_id, n in stem_counts]
    )
    fitted_model = ToxicityModel.fit(
        make_corpus_df(spark, "documents", rows), labels_df
    )

    dispersed_tokens = make_text(20_000, []).split()
    dispersed_tokens[::60] = rng.choices(
        make_text(25, range(25)).split(), k=len(dispersed_tokens[::60])
    )
    clustered_positions = [[0, 9, 30], [9_990, 10_010], [19_800, 19_999]]
    toxic = [
        " ".join(dispersed_tokens),
        *(make_text(20_000, positions) for positions in clustered_positions),
    ]
    clean = [make_text(20_000, []), make_text(20_000, range(0, 20_000, 200))]
    assert (
        fitted_model.scores(toxic).min() > 0.8
        and fitted_model.scores(clean).max() < 0.1
    )


def test_learns_rare_insults_despite_many_more_frequent_features(spark):
    rng = random.Random(6)
    frequent_text = " ".join(
        "".join(rng.choices(ascii_lowercase, k=12)) for _ in range(5000)
    )
    toxic = [frequent_text] * 8 + [insult for insult in INSULTS for _ in range(5)]
    texts = [f"{prefix} {generate_text(rng, 20)}" for prefix in toxic + [""] * 300]
    labels = [(doc_id, 1, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    fitted_model = ToxicityModel.fit(
        make_corpus_df(spark, "documents", list(enumerate(texts))),
        make_corpus_df(spark, "labels", labels),
    )
    assert (
        fitted_model.scores(INSULTS).min() > 0.5
        and fitted_model.scores([generate_text(rng, 20)])[0] < 0.1
    )


def test_empty_input(spark):
    empty_df = make_corpus_df(spark, "documents", [])
    untrained_model = ToxicityModel.fit(empty_df, make_corpus_df(spark, "labels", []))
    assert deobfuscate_texts(empty_df, untrained_model.characters).count() == 0
    assert collect_sorted_rows(
        score_toxicity(
            make_corpus_df(spark, "documents", [(1, "n1twit")]), untrained_model
        )
    ) == [(1, 0)]


def test_compute_toxicity_scores_is_accurate_on_held_out_labels(spark):
    # Smaller scale factors have too few labels to cover most insults even once.
    data_dir = get_test_data_dir("sf0.1")
    labels = dict(run_corpus_sql("SELECT doc_id, toxic FROM labels", data_dir))
    result = jobs.compute_toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in result
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in result
        if row.held_out and row.doc_id in labels
    ]
    assert pairs.count((1, 1)) >= 0.92 * (pairs.count((1, 1)) + pairs.count((1, 0)))
    assert pairs.count((0, 1)) <= 0.01 * len(pairs)
