"""Tests for fuzzy lexicon matching, context weighting and model training. The insults and their misspellings are synthetic test data."""

import random
import zlib
from dataclasses import replace
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from homestock.llm import queries
from homestock.llm.kernels.abuse import ADDRESSED, QUOTED, REPORTED
from homestock.llm.kernels.lexicon import NUM_DISTANCES, Trie, max_edit_distance
from homestock.llm.stored_lexicon import StoredLexicon
from homestock.llm.toxicity import (
    ToxicityModel,
    build_model_from_lexicon,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    random_text,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_tuples

LEXICON = build_model_from_lexicon(["nitwit", "blockhead", "oaf", "dunder*"])


def labels(spark, rows):
    return make_df(spark, "doc_id bigint, toxic int", rows)


def scores(spark, texts, model=LEXICON):
    return [
        score
        for _, score in collect_sorted_tuples(
            score_toxicity(make_numbered_documents(spark, texts), model),
            "doc_id",
            "score",
        )
    ]


def four_letter_words(count):
    return list(map("".join, islice(product(ascii_lowercase, repeat=4), count)))


def distance(term, word):
    """Return the edit distance, counting insertions, deletions, substitutions and transpositions. A * in the word matches any letter."""
    term_chars = term.removesuffix("*")
    dp = [list(range(len(word) + 1))]
    for i, term_char in enumerate(term_chars):
        dp.append([i + 1])
        for j, word_char in enumerate(word):
            costs = [
                dp[-2][j] + (word_char not in (term_char, "*")),
                dp[-2][j + 1] + 1,
                dp[-1][-1] + 1,
            ]
            if (
                i
                and j
                and word[j - 1] in (term_char, "*")
                and word_char in (term_chars[i - 1], "*")
            ):
                costs.append(dp[-3][j - 1] + 1)
            dp[-1].append(min(costs))
    return min(dp[-1]) if term.endswith("*") else dp[-1][-1]


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.from_regex(r"[aé]{1,12}\*?|a{26}|a{27,32}", fullmatch=True),
        max_size=12,
        unique=True,
    ),
    st.lists(
        st.from_regex(r"[aé]{0,12}x?|[aé*]{3,9}|a{23,40}", fullmatch=True), max_size=30
    ),
)
def test_trie_finds_nearest_term(terms, words):
    def brute_force_nearest(word):
        candidates = [
            (edits, n)
            for n, term in enumerate(terms)
            if (edits := distance(term, word)) <= max_edit_distance(term)
        ]
        return (
            min(candidates)[1] * NUM_DISTANCES + min(candidates)[0]
            if candidates
            else -1
        )

    assert Trie(terms).nearest(pa.array(words, pa.string())).tolist() == [
        brute_force_nearest(word) for word in words
    ]


def test_matches_misspellings_within_max_edit_distance(spark):
    text = "N1TW1T,nitwitt mitwit blokhed dunderheads oak nitpick"
    matches = (
        score_toxicity(make_numbered_documents(spark, [text]), LEXICON).first().matches
    )
    expected = [
        (0, "nitwit", 0),
        (1, "nitwit", 1),
        (2, "nitwit", 1),
        (3, "blockhead", 2),
        (4, "dunder*", 0),
    ]
    assert [
        (match.position, match.term, match.distance) for match in matches
    ] == expected


def test_matches_terms_despite_punctuation_masking_and_transpositions(spark):
    exact_matches = [
        "nitwit—go away",
        "¡oaf!",
        "an oaf…",
        "a\xa0nitwit",
        "oaf🙂",
        "n*twit",
        "n!twit",
        "n**w#t",
    ]
    exact_matches += ["*oaf*", "no!oaf", "it’s the oaf’s", "'tis an oaf, isn't it"]
    evidence_by_text = dict.fromkeys(exact_matches, 1) | dict.fromkeys(
        ["nitiwt", "intwit", "nit\u200bwit"], 0.8
    )
    evidence_by_text |= dict.fromkeys(["‘nitwit’", "so 'it's an oaf', then"], QUOTED)
    evidence_by_text |= dict.fromkeys(["o*", "*f", "* * *", "éoaf"], 0)
    result_df = score_toxicity(
        make_numbered_documents(spark, list(evidence_by_text)).coalesce(1), LEXICON
    )
    assert dict(collect_sorted_tuples(result_df, "text", "evidence")) == pytest.approx(
        evidence_by_text
    )


def test_evidence_and_score_match_reference(spark):
    rng = random.Random(0)
    vocabulary = [
        "nitwit",
        "nitwti",
        "blokhed",
        "dunderpate",
        "oaf",
        "you",
        "said",
        '"',
        *"abcdefghijklmnop",
    ]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(70))) for _ in range(100)]
    for row in score_toxicity(make_numbered_documents(spark, texts), LEXICON).collect():
        words, evidence = row.text.split(), 0
        for position, word in enumerate(words):
            if edit_distances := [
                distance(term, word)
                for term in LEXICON.terms
                if distance(term, word) <= max_edit_distance(term)
            ]:
                before = words[:position]
                after = words[position + 1 :]
                is_quoted = (
                    before.count('"') % 2 and '"' in before[-20:] and '"' in after[:20]
                )
                context_weight = (QUOTED if is_quoted else 1) * (
                    REPORTED if "said" in before[-5:] else 1
                )
                is_addressed = context_weight == 1 and "you" in before[-5:] + after[:5]
                evidence += (1, 0.8, 0.6)[min(edit_distances)] * (
                    ADDRESSED if is_addressed else context_weight
                )
        logit = (
            -4
            + 3 * np.log1p(evidence)
            + 2 * np.log1p(100 * evidence / (len(words) + 10))
        )
        assert (row.evidence, row.score) == pytest.approx(
            (evidence, 1 / (1 + np.exp(-logit)))
        )


def test_quoted_insults_score_lower_than_direct_abuse(spark):
    addressed, misspelled, plain, unclosed_quote, reported, quoted = scores(
        spark,
        [
            "so you are a nitwit",
            "so you are a nittwit",
            "so he is a nitwit",
            'so " is a nitwit',
            "they called him a nitwit",
            "she wrote “you are a nitwit” there",
        ],
    )
    assert addressed > misspelled > plain == unclosed_quote > 0.5 > reported > quoted


def test_context_stops_at_document_boundaries_and_long_quotes_are_not_discounted(spark):
    long_quote = f'"{random_text(0, 30)} nitwit {random_text(1, 30)}"'
    long_text = f"{random_text(2, 100_000, 'xyz')} oaf"
    texts = ['you said "', "nitwit", '" you', long_quote, long_text]
    result_df = score_toxicity(
        make_numbered_documents(spark, texts).coalesce(1), LEXICON
    )
    assert collect_sorted_tuples(result_df, "doc_id", "evidence") == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]


def test_held_out_accuracy_on_the_sample_corpus(spark, tables):
    rows = collect_by_doc_id(queries.toxicity_scores(spark, str(tables / "sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows.values()
    )
    held_out = [
        label
        for label in read_sample_rows(tables / "sf0.1", "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    y_true, y_pred = np.array(
        [(label["toxic"], rows[label["doc_id"]]["predicted"]) for label in held_out],
        bool,
    ).T
    assert y_pred[y_true].mean() > 0.9
    assert y_pred[~y_true].mean() < 0.01


@pytest.mark.parametrize(
    "harmless_bytes", [10**6, 0], ids=["look-alikes broadcast", "look-alikes joined"]
)
def test_training_learns_terms_and_discounts_benign_near_matches_and_duplicates(
    spark, harmless_bytes
):
    toxic = [
        f"{random_text(n, 20)} wally {random_text(-n, 20)} nitwit" for n in range(1, 41)
    ] + [f"{random_text(0, 40)} nitwit"] * 30
    clean = [
        f"{random_text(n, 20)} rally {random_text(-n, 20)}" for n in range(100, 300)
    ]
    labels_df = labels(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    )
    model = train_toxicity_model(
        make_numbered_documents(spark, toxic + clean),
        labels_df,
        harmless_bytes=harmless_bytes,
    )
    assert isinstance(model.harmless, tuple) == bool(harmless_bytes)
    assert sorted(model.terms) == ["nitwit", "wally"]
    exact_score, misspelled_score, benign_score = scores(
        spark, ["what a wally", "what a waly", "what a rally"], model
    )
    assert min(exact_score, misspelled_score) > 0.5 > benign_score


def test_number_of_learned_terms_is_not_capped(spark):
    words = four_letter_words(5_100)
    toxic = [" ".join(np.random.default_rng(n).permutation(words)) for n in range(10)]
    labels_df = labels(spark, [(n, int(n < 10)) for n in range(50)])
    model = train_toxicity_model(
        make_numbered_documents(spark, toxic + ["good morning"] * 40), labels_df
    )
    assert len(model.terms) == len(words)
    assert score_toxicity(make_numbered_documents(spark, words), model).filter(
        "evidence > 0"
    ).count() == len(words)


def test_stored_lexicon_matches_single_trie(spark):
    terms = [*LEXICON.terms, "nitwix", "dunderhead", "nit*", "wally"]
    in_memory_model = replace(build_model_from_lexicon(terms), harmless=("rally",))
    rows = [
        (term, float(rank), weights)
        for rank, (term, weights) in enumerate(
            zip(terms, in_memory_model.weights.tolist())
        )
    ]
    stored_lexicon = StoredLexicon(
        make_df(spark, "term string, rank double, weights array<double>", rows),
        7,
        block_bytes=400,
    )
    partitioned_model = ToxicityModel(stored_lexicon, harmless=in_memory_model.harmless)
    rng = random.Random(0)
    vocabulary = 'nitwit nitwiz n*twit blokhed dunderhead oaf no!oaf oaf!wally rally waly you said " a b c'.split()
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(60)]
    docs_df = documents(
        spark,
        [
            (None, "oaf"),
            (None, "no"),
            (1, "oaf"),
            (1, "oaf"),
            *enumerate(EDGE_CASE_TEXTS + texts, 2),
        ],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["words", "word", "matches"], F.lit("x"))
    )
    actual_df, expected_df = (
        score_toxicity(docs_df, model) for model in (partitioned_model, in_memory_model)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert score_toxicity(documents(spark, []), partitioned_model).collect() == []


def test_training_is_equivalent_when_lexicon_is_too_large_to_broadcast(spark):
    insults = [
        "wally",
        "nitwit",
        *(f"dunder{suffix}" for suffix in four_letter_words(3)),
    ]
    toxic = [
        f"{random_text(n, 10)} {insults[n % 5]} {random_text(-n, 10)}"
        for n in range(1, 101)
    ]
    clean = [
        f"{random_text(n, 10)} rally {random_text(-n, 10)}" for n in range(200, 500)
    ]
    docs_df = make_numbered_documents(spark, toxic + clean)
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(400)])
    in_memory_model = train_toxicity_model(docs_df, labels_df, ["oaf"])
    partitioned_model = train_toxicity_model(
        docs_df, labels_df, ["oaf"], lexicon_bytes=60
    )
    assert in_memory_model.terms == ["oaf", "dunderaaa*", "nitwit", "wally"]
    assert partitioned_model.terms.parts == 3
    assert dict(
        collect_sorted_tuples(partitioned_model.terms.rows, "term", "weights")
    ) == dict(zip(in_memory_model.terms, in_memory_model.weights.tolist()))
    assert (partitioned_model.harmless, partitioned_model.curve) == (
        in_memory_model.harmless,
        pytest.approx(in_memory_model.curve),
    )


def test_length_of_learned_terms_is_not_capped(spark):
    words = ["dunderheadedblockheadednitwit", "oaf" * 5_000]
    toxic = [
        f"{random_text(n, 20)} {words[n % 2]} {random_text(-n, 20)}"
        for n in range(1, 41)
    ]
    labels_df = labels(spark, [(n, int(n < len(toxic))) for n in range(200)])
    model = train_toxicity_model(
        make_numbered_documents(
            spark, toxic + [random_text(n, 40) for n in range(100, 260)]
        ),
        labels_df,
    )
    assert sorted(model.terms) == words
    *exact_scores, near_match_score = scores(
        spark, [f"what a {word}" for word in [*words, words[0] + "x"]], model
    )
    assert min(exact_scores) > 0.5 > near_match_score


@pytest.mark.parametrize("term", ["", "*", "a" * 27 + "*"])
def test_rejects_unmatchable_terms(term):
    with pytest.raises(ValueError, match="needs a letter"):
        build_model_from_lexicon(["a" * 26 + "*", term])


def test_allowlist_of_benign_near_matches_is_not_capped(spark):
    clean = " ".join(f"dunder{suffix}" for suffix in four_letter_words(100_100))
    labels_df = labels(spark, [(0, 1), (1, 0), (2, 0)])
    model = train_toxicity_model(
        make_numbered_documents(spark, ["dunderheads", clean, clean]),
        labels_df,
        known_terms=["dunder*"],
    )
    matches = (
        score_toxicity(make_numbered_documents(spark, [f"{clean} dunderheads"]), model)
        .first()
        .matches
    )
    assert [match.word for match in matches] == ["dunderheads"]


def test_handles_edge_case_texts_labels_ids_and_columns(spark):
    rows = [
        (None, "nitwit"),
        (1, "nitwit"),
        (1, "nitwit"),
        *enumerate(EDGE_CASE_TEXTS, 2),
    ]
    docs_df = documents(spark, rows).withColumn("score", F.lit("x"))
    labels_df = labels(
        spark,
        [(None, 1), (1, 1), (1, 1), (2, 0), (3, 0), (4, None), (5, 0), (5, 1), (99, 1)],
    )
    result_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df, known_terms=["nitwit"])
    )
    assert collect_sorted_tuples(result_df.filter("score >= 0.5"), "doc_id") == [
        (1,),
        (1,),
        (None,),
    ]
    assert collect_sorted_tuples(
        result_df.filter("score < 0.5").groupBy("score").count(), "count"
    ) == [(len(EDGE_CASE_TEXTS),)]
    assert_extra_columns_unchanged(result_df)


@pytest.mark.parametrize("known", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_training_data_gives_constant_scores(spark, known):
    model = train_toxicity_model(
        make_numbered_documents(spark, ["a b", "c d"]), labels(spark, known)
    )
    assert model.terms == []
    assert len(set(scores(spark, ["a b", "c d", None], model))) == 1
    assert score_toxicity(documents(spark, []), model).collect() == []
