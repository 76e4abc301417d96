import hashlib
from datetime import date
from urllib.parse import quote_plus

from pyspark.sql.functions import col, lit

from showtally.functions import keys, urls
from tests.support import evaluate_expression, create_df


def test_program_code_requires_supported_image_extension(spark):
    posters = [
        "https://a.example/x/P0042.JPG?v=1/P7.png",
        "https://a.example/P0042.jpeg",
        None,
    ]
    assert evaluate_expression(spark, keys.program_code("x"), posters) == [
        "p0042",
        None,
        None,
    ]


def test_title_slug(spark):
    slugs = evaluate_expression(
        spark, keys.title_slug("x"), ["가을 Night (2)!", "!!!", "-a--b-"]
    )
    assert slugs == ["t-가을-night-2", "t-", "t-a-b"]


def test_row_hash_matches_sha1_of_compact_json(spark):
    rows = [('가"\\\n\x1f/', None, date(2026, 5, 1), True)]
    df = create_df(spark, "text string, count int, day date, flag boolean", rows)
    compact_json = (
        '{"text":"가\\"\\\\\\n\\'
        + 'u001F/","count":null,"day":"2026-05-01","flag":true}'
    )
    expected = hashlib.sha1(compact_json.encode()).hexdigest()[:16]
    assert df.select(keys.row_hash(*df.columns)).first()[0] == expected


def test_allowed_url_requires_exact_host_match(spark):
    expected = {
        " HTTPS://IMG.a.example/1.jpg ": "HTTPS://IMG.a.example/1.jpg",
        "https://img.a.example.other.test/1.jpg": None,
        "https://imgXa.example/1.jpg": None,
        "ftp://img.a.example/1.jpg": None,
    }
    allowed = urls.allowed_url("x", ["img.a.example"])
    assert evaluate_expression(spark, allowed, list(expected)) == list(
        expected.values()
    )


def test_query_values_are_form_encoded(spark):
    values = ["".join(map(chr, range(1, 128))), "김 민 \N{CRESCENT MOON}", "%7E"]
    url = urls.query_url("https://a.example/s", {"q": col("x"), "page": lit("1")})
    expected = [f"https://a.example/s?q={quote_plus(value)}&page=1" for value in values]
    assert evaluate_expression(spark, url, values) == expected
