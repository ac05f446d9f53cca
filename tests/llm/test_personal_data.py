"""Places of credentials.  All of them are made up for the tests."""

import random

from textloom.llm import personal_data


def test_long_credentials_are_covered_to_their_end(spark):
    pick = random.Random(1)
    token = "".join(pick.choice("abcdefgh23456789") + pick.choice("JKLM") for _ in range(400))
    texts = [f"login token={token} and more", f"login token={token}/a.b@c.example.org/{token} end", "password: a.b@c.example.org"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(table).collect()}
    spans = {i: [(s.kind, texts[i][s.start:s.end]) for s in r.likely] for i, r in found.items()}
    assert spans[0] == [("secret", f"token={token}")]
    assert spans[1] == [("secret", f"token={token}/"), ("secret", f"/{token}")]
    assert spans[2] == [] and [s.kind for s in found[2].exact] == ["email"]


def test_many_matches_in_one_text(spark):
    # Made-up addresses; the time would be minutes if it grew with the square.
    values = [f"10.{k % 200}.{k // 200}.7" for k in range(20_000)]
    text = "é ".join(values)
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").first()
    assert [text[s.start:s.end] for s in row.exact] == values
