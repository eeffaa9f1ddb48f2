import random

import pytest

import corpus_pipeline
from tests.llm.samples import table, with_conflicting_columns
from trendscore.llm.reports import read_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_removes_its_injected_defects(spark, tiny):
    english_docs = read_table(spark, tiny, "documents").filter("lang = 'en'").collect()
    words = [
        word for doc in english_docs for word in doc.text.split() if word.isalpha()
    ]
    rng = random.Random(0)
    clean_texts = [" ".join(rng.choices(words, k=300)) + "\n" for _ in range(30)]
    passage = " ".join(rng.choices(words, k=60))
    benchmark_text = read_table(spark, tiny, "benchmark").first().text
    # Synthetic defects: null text, an unknown language, a near-duplicate, a shared passage and a benchmark item.
    injected = {
        100: None,
        101: "Съешь же ещё этих мягких французских булок",
        102: clean_texts[0].upper(),
        103: clean_texts.pop() + passage,
        104: f"{passage} {clean_texts.pop()}",
        105: clean_texts.pop() + benchmark_text,
    }
    texts = {
        **dict(enumerate(clean_texts[:-1])),
        None: clean_texts[-1],
        50: " ".join(rng.choices(words, k=50_000)),
        **injected,
    }
    rows = [
        (doc_id, text, "en" if doc_id in range(20) else None, None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs = with_conflicting_columns(
        table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA),
        "score",
        "rejected",
        "n_words",
        "kept_text",
    )
    expected_dtypes = docs.dtypes
    expected_ids = set(texts)

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{100, 101}, {102}, set(), {105}]
    ):
        docs = stage(spark, docs, tiny)
        actual, expected_ids = docs.collect(), expected_ids - dropped_ids
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in actual} == expected_ids
        )
        docs = spark.createDataFrame(actual, docs.schema)
    assert len(actual) == len(expected_ids)
    for row in actual:
        assert row.text == texts[row.doc_id].replace(passage, "").lstrip()
        assert (row.n_chars, row.score, row.n_words) == (len(row.text), "mine", "mine")
    assert {
        row.doc_id for row in corpus_pipeline.STAGES[-1][1](spark, docs, tiny).collect()
    } == expected_ids


def test_labelled_gibberish_and_unknown_languages_are_dropped(spark, small):
    docs = read_table(spark, small, "documents")
    rng = random.Random(0)

    def generate_words(alphabet: str, n_words: int) -> list[str]:
        return [
            "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
        ]

    # Synthetic data: gibberish and an invented language, each 2% of the rows, labelled as known languages.
    vocabulary = generate_words("абвгдежзиклмнопрстуя", 500)
    texts = [generate_words("abcdefghijklmnopqrstuvwxyz", 200) for _ in range(20)]
    texts += [rng.choices(vocabulary, k=200) for _ in range(20)]
    labels = ["en", "en", "de", "fr", "es"] * 8
    rows = [
        (-1 - index, text, labels[index], None, len(text))
        for index, text in enumerate(map(" ".join, texts))
    ]
    filtered_docs = corpus_pipeline.keep_known_languages(
        spark, docs.unionByName(table(spark, rows, DOCUMENTS_SCHEMA)), small
    )
    is_injected = [row.doc_id < 0 for row in filtered_docs.select("doc_id").collect()]
    assert is_injected.count(True) == 0
    assert is_injected.count(False) >= 998


def test_text_mixing_known_languages_is_kept(spark, small):
    docs = read_table(spark, small, "documents")
    by_language = dict(docs.filter("n_chars > 1000").select("lang", "text").collect())
    text = " ".join(sample[:500] for sample in by_language.values())
    mixed_doc = table(spark, [(-1, text, "en", None, len(text))], DOCUMENTS_SCHEMA)
    assert (
        corpus_pipeline.keep_known_languages(spark, docs.unionByName(mixed_doc), small)
        .filter("doc_id = -1")
        .count()
        == 1
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_accept_empty_input(spark, tiny, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], DOCUMENTS_SCHEMA), tiny
        ).collect()
        == []
    )


def test_run_packs_most_sample_documents(spark, tiny):
    pieces = corpus_pipeline.run(spark, tiny).collect()
    assert 150 < len({piece.doc_id for piece in pieces}) < 190
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 1024
        for piece in pieces
    )
