import pytest

from hearthline.llm import queries
from hearthline.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_share,
)
from tests.llm.support import (
    preserves_clashing_columns,
    make_df,
    random_text,
    read_sample_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, each with its own alphabet.
LETTERS_BY_LANGUAGE = {"ka": "aeikt", "lo": "aoulm", "ré": "éèirs"}


def make_language_text(lang, num_words, seed=-1):
    return random_text(seed, num_words, LETTERS_BY_LANGUAGE[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_language_text(lang, 300, i), lang)
        for i in range(20)
        for lang in LETTERS_BY_LANGUAGE
    ]
    return fit_language_model(
        make_df(spark, [*rows, (1, None, "xx"), (2, "zzz", None)], LABELLED_SCHEMA)
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels)
    assert sum(is_correct) / len(is_correct) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_estimates_language_mixture_proportions(spark, model):
    text = f"{make_language_text('lo', 300)} {make_language_text('ré', 700)}"
    (row,) = identify_languages(make_df(spark, [(1, text)]), model).collect()
    assert row.lang_pred == "ré"
    assert dict(row.mixture) == pytest.approx({"ré": 0.76, "lo": 0.24}, abs=0.02)


def test_high_penalty_excludes_minor_languages_from_mixture(spark, model):
    docs_df = make_df(spark, [(1, f"{make_language_text('ka', 500)} mol")])
    mixture_sizes = [
        len(identify_languages(docs_df, model, penalty).first().mixture)
        for penalty in (10, 0.1)
    ]
    assert mixture_sizes[0] == 1 < mixture_sizes[1]


def test_edge_case_rows(spark, model):
    long_text = (
        f"{make_language_text('ka', 50_000)} {make_language_text('lo', 200_000)}"
    )
    texts = [None, "", "12 + 3 — ½", "ÉRÈS", "ÉRÈS", long_text, "это другой язык"]
    docs_df = with_clashing_columns(make_df(spark, enumerate(texts)))
    rows = sorted(identify_languages(docs_df, model).collect())
    assert [row.lang_pred for row in rows[:6]] == ["und"] * 3 + ["ré", "ré", "lo"]
    assert rows[6].lang_pred in LETTERS_BY_LANGUAGE
    assert rows[6].score == rows[0].score == 0

    filtered_rows = filter_by_language_share(docs_df, model).collect()
    assert sorted(row.doc_id for row in filtered_rows) == [3, 4, 5]
    assert preserves_clashing_columns(filtered_rows + rows)
    assert [
        row.doc_id for row in filter_by_language_share(docs_df, model, ["lo"]).collect()
    ] == [5]


def test_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(make_df(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_df(spark, [(None, "text")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
