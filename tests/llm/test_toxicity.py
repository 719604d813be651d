"""Test passage detection, stem generalization and robustness to duplicates on synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from crawlsieve.llm.filters.lexicon import PrefixTree
from crawlsieve.llm.filters.toxicity import fit_toxicity
from tests.llm.corpus import replace_random_words, make_toxic_words, words
from tests.support.build import make_df

TOXIC_TEXT = "NITWIT, you dolt—numbskull"


def fit_model(spark, toxic_docs: list[list[str]], clean_docs: list[list[str]]):
    rows = [
        (n, " ".join(text), int(n < len(toxic_docs)))
        for n, text in enumerate(toxic_docs + clean_docs)
    ]
    train_df = make_df(spark, rows, "doc_id long, text string, toxic int")
    return fit_toxicity(train_df, train_df)


def assess_texts(spark, model, texts: list[str | None]) -> list:
    df = make_df(spark, enumerate(texts), "number int, text string")
    return [
        result
        for _, result in sorted(df.select("number", model.assess("text")).collect())
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    duplicated_doc = [*make_toxic_words(rng, 100), "marmalade", "xylophone"]
    toxic_docs = [make_toxic_words(rng, 80) for _ in range(100)] + [
        replace_random_words(rng, duplicated_doc, 2) for _ in range(100)
    ]
    return fit_model(spark, toxic_docs, [words(rng, 80) for _ in range(600)])


def test_detects_each_toxic_passage_in_long_text(spark, model):
    filler = " ".join(words(random.Random(1), 50_000))
    text = f"\U0001f600 {filler} {TOXIC_TEXT} {filler} {TOXIC_TEXT}"
    (result,) = assess_texts(spark, model, [text])
    assert [text[passage.start : passage.end] for passage in result.passages] == [
        TOXIC_TEXT
    ] * 2
    assert result.score > 0.9 and all(
        passage.p_value < 0.01 for passage in result.passages
    )


def test_passage_p_value_increases_with_text_length(spark, model):
    short_result, long_result = assess_texts(
        spark, model, [TOXIC_TEXT, TOXIC_TEXT + " baba" * 10_000]
    )
    assert short_result.passages[0].p_value < long_result.passages[0].p_value / 1_000


def test_similar_spellings_and_benign_words_from_duplicates_are_not_flagged(
    spark, model
):
    texts = [
        None,
        "",
        "... 42",
        "dolphins number nitrates",
        "marmalade xylophone marmalade",
    ]
    results = assess_texts(spark, model, texts)
    assert len({result.score for result in results}) == 1
    assert all(result.score < 0.05 and not result.passages for result in results)


def test_toxic_stem_generalizes_to_unseen_forms_but_not_known_benign_words():
    counts = {
        "grubface": (9, 0),
        "grubhead": (9, 0),
        "grubbrain": (9, 0),
        "grublike": (0, 9),
    }
    counts |= {"the": (1_000, 9_000), "grumble": (10, 90)}
    lexicon = PrefixTree(pa.array(counts.keys())).fit(
        *np.array(list(counts.values())).T
    )
    scores = lexicon.log_odds(
        pa.array(["grubface", "grubnose", "grublike", "grumble", "new"])
    )
    assert (scores > 1).tolist() == [True, True, False, False, False]


def test_single_class_labels_produce_constant_score(spark):
    single_class_model = fit_model(spark, [], [words(random.Random(0), 20)])
    assert [
        result.score
        for result in assess_texts(spark, single_class_model, [TOXIC_TEXT, None])
    ] == pytest.approx([0, 0], abs=1e-6)
