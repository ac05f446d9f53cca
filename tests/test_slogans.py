import random
from collections import Counter

from textloom.plans import slogans
from textloom.plans.similar import post_similarity_clusters


def test_variants_of_made_up_slogans(spark):
    slogan = "build bright new schools across every northern county"
    rows = [(1, "ann", slogan, "2020-02"), (2, "ann", slogan, None), (3, "ann", slogan.upper() + "!", "2020-05"), (4, "ann", "something else entirely", "2019"),
            (5, "bob", slogan, "2018"), (6, "bob", None, "2018"), (7, "bob", "", "2018")]
    found = slogans.slogan_variants(spark.createDataFrame(rows, "post_id long, handle string, text string, time string")).collect()
    assert sorted(map(tuple, found)) == [
        ("ann", 1, slogan.upper() + "!", 1, "2020-05", "2020-05", "2020-02", "2020-05"),
        ("ann", 1, slogan, 2, "2020-02", "2020-02", "2020-02", "2020-05")]


def test_variants_cover_whole_clusters(spark, tiny_dir):
    found = slogans.campaign_slogan_variants(spark, tiny_dir).collect()
    sizes = Counter()
    for r in found:
        sizes[r.cluster_id] += r.n_posts
    handles = {r.handle for r in slogans.campaign_handles(slogans.read_table(spark, tiny_dir, "accounts")).collect()}
    clusters = {r.cluster_id: r.cluster_size for r in post_similarity_clusters(spark, tiny_dir).collect() if r.handle in handles}
    assert found and sizes == clusters


def test_long_posts_are_weighted_without_a_stored_row_per_word(spark):
    # Made-up posts of 100 words each, no two of them similar.
    pick = random.Random(4)
    rows = [(i, f"h{i % 3}", " ".join(f"word{k}" for k in pick.sample(range(2000), 100)), None) for i in range(2000)]
    posts = spark.createDataFrame(rows, "post_id long, handle string, text string, time string")
    files = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    size = lambda: sum(found.apply(k).length() for found in [files()] for k in range(found.size()))
    before = size()
    assert slogans.slogan_variants(posts).count() == 0
    assert size() - before < 6_000_000
