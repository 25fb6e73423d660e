"""Test language identification: the text model on held-out texts and each metadata signal on ambiguous texts."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    collect_by_id,
    generate_text,
    sample_dir,
    read_sample_rows,
    table,
)
from wakeline.llm import web
from wakeline.llm.language import identify_languages, train_language_model
from wakeline.llm.queries import in_fold, languages, read_corpus

SCHEMA = "doc_id long, text string, tag string, site string"

# Two synthetic languages with disjoint alphabets, apart from one shared word.
SHARED_WORD = "zzyzzy"
GERMAN = generate_text(1, 400, "abcde")
FRENCH = GERMAN.translate(str.maketrans("abcde", "klmno"))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (f"{GERMAN} {SHARED_WORD}", "de-DE"),
        (f"{FRENCH} {SHARED_WORD}", "FR"),
        (None, "de"),
        ("x", None),
        ("x", "??"),
    ]
    return train_language_model(table(spark, examples, "text string, lang string"))


def identify(spark, model, rows):
    return identify_languages(
        table(spark, rows, SCHEMA), model, declared=F.col("tag"), host=F.col("site")
    )


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    rows = [(100 + n, GERMAN, "de", "www.one.com") for n in range(60)]
    rows += [(200 + n, FRENCH, "fr", "www.two.org") for n in range(30)]
    rows += [(300 + n, FRENCH, "fr", "paris.one.com") for n in range(30)]
    cases = {
        "a known host": (SHARED_WORD, None, "www.one.com", "de"),
        "a host that differs from its domain": (
            SHARED_WORD,
            None,
            "PARIS.one.com",
            "fr",
        ),
        "a new host of a known domain": (SHARED_WORD, None, "new.one.com", "de"),
        "a new domain under a known suffix": (SHARED_WORD, None, "three.org", "fr"),
        "a country suffix": (SHARED_WORD, None, "four.fr", "fr"),
        "another country suffix": (SHARED_WORD, None, "five.co.at", "de"),
        "a declared tag": (SHARED_WORD, "fr-CA", None, "fr"),
        "another declared tag": (SHARED_WORD, "DE", None, "de"),
        "a clear text against everything else": (FRENCH, "de", "www.one.com", "fr"),
    }
    actual = collect_by_id(
        identify(
            spark,
            model,
            rows + [(n, *case[:3]) for n, case in enumerate(cases.values())],
        )
    )
    assert {name: actual[n].language for n, name in enumerate(cases)} == {
        name: case[3] for name, case in cases.items()
    }
    assert actual[0].confidence > actual[2].confidence


def test_ignores_language_tag_declared_on_every_document(spark, model):
    rows = [(n, FRENCH if n % 4 else GERMAN, "de", None) for n in range(1, 200)]
    assert (
        collect_by_id(identify(spark, model, [*rows, (0, SHARED_WORD, "de", None)]))[
            0
        ].language
        == "fr"
    )


def test_handles_nulls_gibberish_duplicates_long_texts_and_empty_input(spark, model):
    rows = [
        (1, None, "de", None),
        (2, "", None, ""),
        (3, "12 + 34", "", "10.0.0.1"),
        (4, generate_text(3, 50, "бвгджзклмн"), "de", None),
        (5, f"{FRENCH} " * 2000, "tlh", None),
        (6, GERMAN, None, None),
        (6, GERMAN, None, None),
        (None, GERMAN, None, None),
    ]
    actual = sorted(
        (row.doc_id or 7, row.accepted and row.language)
        for row in identify(spark, model, rows).collect()
    )
    assert actual == [
        (1, False),
        (2, False),
        (3, False),
        (4, False),
        (5, "fr"),
        (6, "de"),
        (6, "de"),
        (7, "de"),
    ]
    assert identify(spark, model, []).isEmpty()
    untrained_model = train_language_model(table(spark, [], "text string, lang string"))
    assert {
        (row.language, row.accepted)
        for row in identify(spark, untrained_model, rows).collect()
    } == {("und", False)}


def test_predictions_match_labels_on_held_out_documents(spark):
    documents_df = read_corpus(spark, sample_dir(), "documents")
    trained_model = train_language_model(documents_df.filter(~in_fold(0)))
    predictions = identify_languages(
        documents_df.filter(in_fold(0)), trained_model, host=F.col("source")
    ).collect()
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    assert sum(
        row.accepted and row.language == labels[row.doc_id] for row in predictions
    ) > 0.98 * len(predictions)


def test_query_covers_documents_and_pages(spark):
    predictions = languages(spark, sample_dir("sf0.001")).collect()
    urls = {row["page_id"]: row["url"] for row in read_sample_rows("pages", "sf0.001")}
    assert len(predictions) == len(urls) + len(read_sample_rows("documents", "sf0.001"))
    assert all(
        f"/{row.language}/" in urls[row.page_id]
        for row in predictions
        if row.doc_id is None
    )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        "<HTML class=x xml:lang='de-AT'><script>a='</p>'</script><!-- b --><nav>c</nav><p>d &amp; e<style>f",
        '<html><meta content="fr" http-equiv="Content-Language">ad<article lang="es">g</article>footer',
        None,
    ]
    tags_df = spark.createDataFrame([(page,) for page in pages], "html string").select(
        web.extract_declared_language(F.col("html"))
    )
    assert [row[0] for row in tags_df.collect()] == ["de-AT", "fr", None]
    assert [
        text.split() for text in web.extract_visible_text(pa.array(pages)).to_pylist()
    ] == [["d", "e"], ["g"], []]
