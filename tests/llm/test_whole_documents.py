from pyspark.sql import functions as F

from textloom.llm import mixing, sharding


def test_documents_get_the_shards_of_their_whole_rows(spark, tmp_path):
    rows = [(i, f"text {i} " * (i % 7), f"s{i % 3}", "en") for i in range(300)] + [(300, None, None, None), (301, "long " * 200000, "s0", "en")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    whole = sharding.shuffle_into_shards(docs, size=F.octet_length(F.coalesce("text", F.lit(""))) + 64)
    found = sharding.document_shards(spark, str(tmp_path))
    assert {(r.doc_id, r.shard, r.slot) for r in found.collect()} == {(r.doc_id, r.shard, r.slot) for r in whole.collect()}
    assert {r.doc_id: r["size"] for r in found.collect()} == {i: len(t or "") + 1 for i, t, *_ in rows}
    mixed = mixing.document_mix(spark, str(tmp_path)).collect()
    assert {r.doc_id: r["size"] for r in mixed} == {i: len((t or "").split()) for i, t, *_ in rows}
    firsts = [r.positions[0] for r in mixed if r.positions]
    assert firsts == sorted(firsts)
