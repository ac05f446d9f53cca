import random
from collections import Counter

from textloom.plans.themes import common_themes, find_themes, weekly_texts

# Made-up themes, each with words of its own.
PLANTED = {k: [f"{k}{w}" for w in ("tax", "road", "farm", "bank", "fish", "lamp", "coat", "door")] for k in ("ab", "cd", "ef")}


def _texts(spark, seed=1):
    draw = random.Random(seed)
    rows = []
    for handle, mix in (("one", {"ab": 9, "cd": 1}), ("two", {"ab": 1, "cd": 9}), ("three", {"ef": 1})):
        for _ in range(40):
            theme = draw.choices(list(mix), list(mix.values()))[0]
            rows.append((handle, [draw.choice(PLANTED[theme]) for _ in range(30)] + ["everyone"]))
    return spark.createDataFrame(rows, "handle string, words array<string>")


def test_planted_themes_are_found(spark):
    rows = find_themes(_texts(spark), themes=3, top=8).collect()
    terms = {r.theme: r.terms for r in rows}
    assert sorted(terms) == [1, 2, 3]
    named = {theme: Counter(w[:2] for w in words).most_common(1)[0] for theme, words in terms.items()}
    assert {name for name, _ in named.values()} == set(PLANTED) and all(n == 8 for _, n in named.values())
    share = {(r.handle, named[r.theme][0]): r.share for r in rows}
    assert share["one", "ab"] > 0.7 and share["two", "cd"] > 0.7 and share["three", "ef"] > 0.9
    assert all(abs(sum(v for (h, _), v in share.items() if h == handle) - 1) < 1e-9 for handle in ("one", "two", "three"))


def test_same_themes_again(spark):
    texts = _texts(spark)
    first, second = ({(r.theme, r.handle): (r.terms[:5], round(r.share, 6)) for r in find_themes(texts, 3).collect()} for _ in range(2))
    assert first == second


def test_few_or_no_texts(spark):
    assert find_themes(_texts(spark).limit(0)).count() == 0
    one = spark.createDataFrame([("a", ["word"])], "handle string, words array<string>")
    assert all(0 <= r.share <= 1 for r in find_themes(one, 2).collect())


def test_weekly_texts(spark):
    days = [("a", "2024-01-01", "Tax #tag the @me road"), ("a", "2024-01-03", "http://x roads"), ("a", "2024-01-08", "farm"), ("b", None, None), ("b", None, "fish 12")]
    posts = spark.createDataFrame([(i, h, t, d) for i, (h, d, t) in enumerate(days)], "post_id long, handle string, text string, time string")
    got = Counter((r.handle, w) for r in weekly_texts(posts).collect() for w in r.words)
    assert got == Counter([("a", "tax"), ("a", "road"), ("a", "roads"), ("a", "farm"), ("b", "fish")])


def test_campaign_accounts(spark, odd_dir):
    rows = common_themes(spark, odd_dir).collect()
    campaign = {r.handle for r in spark.read.parquet(f"{odd_dir}/accounts.parquet").where("account_group = 'campaign'").collect()}
    assert {r.handle for r in rows} == campaign and {r.theme for r in rows} == set(range(1, 9))
