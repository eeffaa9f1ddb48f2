from collections import Counter

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.workload import logged_workload
from trendscore.llm.kneser_ney import UNICODE_CHARACTERS, CharacterModel
from trendscore.llm.language import fit_language_identifier, identify_languages
from trendscore.llm.ragged import code_points
from trendscore.llm.reports import document_languages, read_table

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SENTENCE = "the cat sat on the mat and the rat ate the hat that sat"


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / UNICODE_CHARACTERS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    n_singletons, n_doubletons = (
        list(counts.values()).count(frequency) for frequency in (1, 2)
    )
    discount = n_singletons / (n_singletons + 2 * n_doubletons)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_recursive_reference_and_sum_to_one():
    counts = Counter(SENTENCE[start : start + 3] for start in range(len(SENTENCE) - 2))
    model = CharacterModel.estimate(
        code_points(list(counts))[0].reshape(-1, 3), np.array(list(counts.values()))
    )
    query_ngrams = ["the", "at ", "thx", "xat", "語語語", "e h"]
    actual = model.probabilities(code_points(query_ngrams)[0].reshape(-1, 3))
    assert actual == pytest.approx(
        [reference_probability(counts, ngram) for ngram in query_ngrams], rel=1e-5
    )
    all_continuations = np.column_stack(
        np.broadcast_arrays(ord("t"), ord("h"), np.arange(UNICODE_CHARACTERS))
    ).astype(np.uint32)
    assert model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_pruning_preserves_full_model_smoothing(spark):
    docs = table(spark, [(1, f"{SENTENCE} quiz", "en")], LABELLED_SCHEMA)
    text = f"   {SENTENCE} quiz "
    counts = Counter(text[start : start + 4] for start in range(len(text) - 3))
    full_model = CharacterModel.estimate(
        code_points(list(counts))[0].reshape(-1, 4), np.array(list(counts.values()))
    )
    (pruned_model,) = fit_language_identifier(docs, max_ngrams=20).models
    rare_prob, unseen_prob = pruned_model.probabilities(
        code_points(["quiz", "quix"])[0].reshape(-1, 4)
    )
    assert rare_prob > 1000 * unseen_prob
    for (pruned_table, _), (full_table, _) in zip(
        pruned_model.levels, full_model.levels, strict=True
    ):
        assert 0 < len(pruned_table.hashes) <= 20 < len(counts)
        assert pruned_table.values == pytest.approx(
            full_table.get(pruned_table.hashes, np.nan)
        )
    all_continuations = np.column_stack(
        np.broadcast_arrays(*map(ord, "he "), np.arange(UNICODE_CHARACTERS))
    ).astype(np.uint32)
    assert pruned_model.probabilities(all_continuations).sum() == pytest.approx(1)


def test_held_out_documents_are_identified(spark, small):
    rows = (
        document_languages(spark, small)
        .join(read_table(spark, small, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == 1000 and 280 < len(held_out) < 390
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert np.mean([row.rejected for row in held_out]) < 0.02
    assert all(0 <= row.score <= 1 for row in rows)


def test_unknown_languages_and_letterless_texts_are_rejected(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    identifier = fit_language_identifier(
        with_conflicting_columns(docs, "draw", "count"), max_ngrams=8000
    )
    assert sum(len(model.levels[-1][0].hashes) for model in identifier.models) <= 8000
    known_doc = docs.filter("n_chars > 1000").first()
    texts = [
        known_doc.text,
        known_doc.text * 300,
        "Съешь же ещё этих мягких французских булок",
        *EDGE_CASE_TEXTS,
    ]
    query_docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts * 2]), "Score"
    )
    rows = identify_languages(query_docs, identifier).collect()
    by_text = {row.text: row for row in rows}
    assert len(rows) == 2 * len(texts) and rows[0]["a.b"] == "mine"
    assert [by_text[text].rejected for text in texts[:3]] == [False, False, True]
    assert (
        by_text[texts[1]].lang_pred == known_doc.lang
        and by_text[texts[2]].lang_pred in identifier.languages
    )
    for text in (None, "", " \t\n", "12 + 34 = 46?"):
        assert (
            by_text[text].lang_pred,
            by_text[text].score,
            by_text[text].rejected,
        ) == ("und", 0, True)


def test_fit_with_untrusted_labels_uses_one_python_worker_per_task(
    spark, tiny, tmp_path
):
    # This synthetic mislabelled text is alone in its partition, so that task has nothing to count once it is rejected.
    mislabelled_doc = table(
        spark,
        [(-1, "Съешь же ещё этих мягких французских булок", "en")],
        LABELLED_SCHEMA,
    )
    docs = (
        read_table(spark, tiny, "documents")
        .select(mislabelled_doc.columns)
        .union(mislabelled_doc)
    )
    with logged_workload(spark, tmp_path) as workload:
        identifier = fit_language_identifier(docs, trust_labels=False)
    assert (
        max(operators.count("MapInArrow") for operators in workload.stage_operators)
        == 1
    )
    assert identify_languages(mislabelled_doc, identifier).first().rejected


def test_ties_are_broken_alphabetically(spark):
    rows = [
        (1, "same", "b"),
        (2, "same", "a"),
        (3, None, "c"),
        (4, "same", None),
        (5, "7", "d"),
    ]
    docs = table(spark, rows, LABELLED_SCHEMA)
    actual = identify_languages(
        docs.filter("doc_id = 4"), fit_language_identifier(docs)
    ).first()
    assert (actual.lang_pred, actual.score) == ("a", 0.5)


def test_handles_empty_training_set(spark):
    identifier = fit_language_identifier(table(spark, [], LABELLED_SCHEMA))
    actual = identify_languages(table(spark, [(1, "word"), (2, None)]), identifier)
    assert actual.select("lang_pred", "rejected").collect() == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(table(spark, []), identifier).collect() == []
