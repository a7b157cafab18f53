import random

import numpy as np
import pytest

from riskloom.llm.language_id import identify_languages, train_language_id
from riskloom.llm.queries import predicted_languages
from tests.llm.made_up import EDGE_CASE_TEXTS, index_by_id, make_corpus, with_dirty_data
from tests.support import collect_sorted

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ra"],
    "bb": ["sch", "ung", "ra", "ä"],
    "cc": ["да", "не", "mi", "то"],
}


def generate_text(lang, seed, length=12):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(length)
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    def kernel(left, right):
        return np.array(
            [
                [
                    len(a & b) / (len(a) * len(b)) ** 0.5
                    for b in map(extract_ngrams, right)
                ]
                for a in map(extract_ngrams, left)
            ]
        )

    langs = list(SYLLABLES) * 10
    train_texts = [generate_text(lang, seed) for seed, lang in enumerate(langs)]
    texts = [
        f"{generate_text(primary, 50, 4)} {generate_text(secondary, 51, 2)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    targets = np.array(langs)[:, None] == np.array(list(SYLLABLES))
    outputs = kernel(texts, train_texts) @ np.linalg.solve(
        kernel(train_texts, train_texts) + 0.1 * np.eye(30), targets
    )
    model = train_language_id(
        make_corpus(spark, train_texts, langs), longest=3, ridge=0.1
    )
    actual = collect_sorted(identify_languages(make_corpus(spark, texts), model))
    assert [lang for _, lang, _ in actual] == [
        list(SYLLABLES)[lang_index] for lang_index in outputs.argmax(axis=1)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        outputs.max(axis=1) / outputs.clip(0).sum(axis=1), abs=0.02
    )


def test_handles_dirty_data_and_rare_language(spark):
    langs = ["aa"] * 200 + ["bb"] * 100 + ["cc"] * 2
    train_texts = [
        generate_text(lang, seed % 50) for seed, lang in enumerate(langs)
    ] + [None, "42", "ka to"]
    docs = with_dirty_data(
        make_corpus(spark, train_texts, langs + ["void", "digits", None])
    )
    model = train_language_id(docs, landmarks=9, max_docs_per_language=20)
    assert model.languages == ("aa", "bb", "cc")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("cc", 900).upper(),
        "7 " * 50_000 + generate_text("bb", 901),
        "— ½ 😀",
    ]
    actual = index_by_id(
        identify_languages(with_dirty_data(make_corpus(spark, texts)), model)
    )
    assert [
        doc_id for doc_id in range(len(texts)) if actual[doc_id].lang_pred == "und"
    ] == [0, 1, 2, 6, 10]
    assert (actual[8].lang_pred, actual[9].lang_pred) == ("cc", "bb")
    assert all(0 <= row.score <= 1 for row in actual.values())


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = train_language_id(make_corpus(spark, []))
    assert collect_sorted(identify_languages(make_corpus(spark, ["word"]), model)) == [
        (0, "und", 0)
    ]
    assert identify_languages(make_corpus(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_corpus(spark, small_tables, sample_documents):
    actual = index_by_id(predicted_languages(spark, small_tables))
    held_out_rows = [
        row for row in sample_documents.to_pylist() if actual[row["doc_id"]].held_out
    ]
    assert (
        sum(actual[row["doc_id"]].lang_pred == row["lang"] for row in held_out_rows)
        > 0.98 * len(held_out_rows)
        > 200
    )
