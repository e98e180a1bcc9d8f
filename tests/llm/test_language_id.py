from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hamsift.llm.language_id import UNDETERMINED, fit_trigram_model, identify_languages
from hamsift.llm.tables import read
from hamsift.sizing import small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, with_clashing_columns

ENGLISH = (
    "the weather was fine and they thought that nothing would ever change with this"
)
GERMAN = (
    "das wetter war schön und sie dachten nicht dass sich jemals etwas ändern würde"
)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        small_table(spark, rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [("en", ENGLISH), ("DE", GERMAN), (None, "ignored"), ("en", None)]
    return fit_trigram_model(small_table(spark, rows, "lang string, text string"))


def test_identifies_language_of_holdout_documents_from_text_only(spark, data_dir):
    docs_df = read(spark, data_dir, "documents")
    holdout_df = docs_df.filter("doc_id % 4 = 0").selectExpr(
        "doc_id AS page_id", "text AS html", "lang"
    )
    model = fit_trigram_model(docs_df.filter("doc_id % 4 != 0"))
    predictions_df = identify_languages(
        holdout_df.withColumn("url", F.lit("")), model
    ).join(holdout_df, "page_id")
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.98


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    crawl = [(None, "https://news.example.com/a", f'<html lang="en"><p>{ENGLISH}')] * 60
    crawl += [(None, "https://de.shop.com/a", f"<html lang=de><p>{GERMAN}")] * 20
    crawl += [(None, "https://en.shop.com/a", ENGLISH)] * 6
    cases = [
        (
            "https://news.example.com",
            f'<html lang="en"><script>{ENGLISH}</script>{GERMAN}',
            "de",
        ),
        ("https://other.com/", "<HTML xml:lang='de-AT'>", "de"),
        (None, '<meta content="de" http-equiv="Content-Language">', "de"),
        ("https://user@EN.shop.com:8080/", "", "en"),
        ("https://new.shop.com/", None, "de"),
        ("https://other.com/", '<html lang="xx">', "en"),
        ("https://unseen.de/", "", "de"),
        ("https://unseen.de/", f"<p>{ENGLISH}</p>" * 30_000, "en"),
        *((text, "", "en") for text in EDGE_CASE_TEXTS),
    ]
    pages_df = make_pages_df(
        spark, [*crawl, *((i, *case[:2]) for i, case in enumerate(cases))]
    )
    predictions = identify_languages(pages_df, model).collect()
    assert len(predictions) == len(crawl) + len(cases)
    assert all(0.5 <= row.confidence <= 1 for row in predictions)
    language_by_page = {row.page_id: row.language for row in predictions}
    assert [language_by_page[i] for i in range(len(cases))] == [
        case[2] for case in cases
    ]


def test_posterior_matches_hierarchically_smoothed_prior(spark, model):
    rows = [
        (1, "http://a.x.org", GERMAN),
        (2, "http://b.x.org", GERMAN),
        (3, "http://a.x.org", ""),
    ]
    prediction = (
        identify_languages(make_pages_df(spark, rows), model, 4)
        .filter("page_id = 3")
        .first()
    )
    vote, prior = model.votes(GERMAN), np.full(2, 0.5)
    for n_neighbours in (2, 0, 1, 1):
        prior = (n_neighbours * vote + 4 * prior) / (n_neighbours + 4)
    assert (prediction.language, prediction.text_language, prediction.host) == (
        "de",
        None,
        "a.x.org",
    )
    assert prediction.confidence == pytest.approx(prior[0])


def test_handles_tied_scores_and_untrained_model(spark, model):
    page_df = make_pages_df(spark, [(1, None, None)])
    assert identify_languages(page_df, model).first()[1:3] == ("de", 0.5)
    untrained_model = fit_trigram_model(
        small_table(spark, [], "lang string, text string")
    )
    assert identify_languages(page_df, untrained_model).first().language == UNDETERMINED


def test_markup_and_tld_identify_languages_unseen_in_training(spark, model):
    italian = "oggi il tempo è molto bello e andiamo al mare"
    russian = "сегодня прекрасная погода"
    cases = [
        ("https://a.it/", f'<html lang="it">{italian}', "it"),
        ("https://a.ru/", f'<html lang="ru">{russian}', "ru"),
        ("https://a.ru/", f'<html lang="uk">{russian}', "uk"),
        ("https://b.it/", f'<html lang="en">{italian}', "it"),
        ("https://c.com/", '<html lang="fi">', "fi"),
        ("https://c.com/", italian, UNDETERMINED),
        ("https://c.de/", f'<html lang="de">{russian * 5000}', UNDETERMINED),
        ("https://a.it/", f'<html lang="it">{ENGLISH}', "en"),
    ]
    pages_df = make_pages_df(spark, [(i, *case[:2]) for i, case in enumerate(cases)])
    predictions = sorted(identify_languages(pages_df, model).collect())
    assert [row.language for row in predictions] == [case[2] for case in cases]
    assert predictions[0].text_language == UNDETERMINED
    assert predictions[4].confidence == pytest.approx(10 / 11)
