"""The stages of the corpus pipeline keep clean documents and act on the others."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from cellflow.session import stored
from cellflow.sources.tables import read_table


def test_one_copy_of_a_passage_stays(spark):
    """The only copy left of a passage isn't dropped with a near duplicate of another document."""
    rnd = random.Random(4)

    def line(words=100):
        return [f"w{rnd.randrange(10 ** 6)}" for _ in range(words)]

    body, passage = [line() for _ in range(8)], "\n".join(" ".join(line(20)) for _ in range(3))
    near = [["changed", *words[1:]] for words in body]
    texts = ["\n".join(map(" ".join, near)), "\n".join([passage, *map(" ".join, body)]),
             *("\n".join([passage, *(" ".join(line()) for _ in range(6))]) for _ in range(2))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    edited = stored(corpus_pipeline.drop_shared_passages(spark, docs, ""), "edited")
    kept = {r.doc_id: r.text for r in corpus_pipeline.drop_near_duplicates(spark, edited, "").collect()}
    assert sorted(kept) == [1, 2, 3] and [i for i in kept if passage in kept[i]] == [1]


def test_stages_one_after_the_other(spark, sf_mid):
    docs = read_table(spark, sf_mid, "documents")
    columns = docs.columns
    extra = docs.where("doc_id < 3").withColumns({"doc_id": F.lit(None).cast("long"), "source": F.lit(None).cast("string")})
    kept = [docs.unionByName(extra).unionByName(docs.where("doc_id = 5"))]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stored(stage(spark, kept[-1], sf_mid), name.replace(" ", "-")))
        if name != "packing":
            assert kept[-1].columns == columns
    start, clean, edited, single, mixed, packed = kept
    harmless = read_table(spark, sf_mid, "labels").where("toxic = 0").join(start, "doc_id")
    assert harmless.join(clean, "doc_id", "left_semi").count() >= 0.97 * harmless.count()
    assert edited.count() == clean.count()
    # The rows without an id are copies of others, so they go like any copy.
    assert single.where("doc_id is null").count() == 0 and single.where("doc_id = 5").count() <= 1
    assert 0.5 * edited.count() < single.count() < edited.count()
    assert {r[0] for r in mixed.groupBy("doc_id").count().where("doc_id is not null").select("count").distinct().collect()} <= {1, 2, 3}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
