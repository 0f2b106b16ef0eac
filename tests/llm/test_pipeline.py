"""The pipeline's stages keep clean documents and drop the others."""

from __future__ import annotations

import corpus_pipeline
from kpiforge.llm import exact, similarity


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001)
        assert after.columns == docs.columns
        kept = spark.createDataFrame(after.toPandas(), docs.schema)
    assert 0 < kept.count() < docs.count()
    assert exact.deduplicate(kept).filter("not kept").isEmpty()
    assert similarity.near_copies(kept).filter("doc_id != component_id").isEmpty()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_sequences_rebuild_from_their_pieces(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(50)
    packed = corpus_pipeline.pack_sequences(spark, docs.unionAll(docs.limit(3)), sf0001).toPandas()
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        joined = b"".join(pieces["ids"])
        assert len(joined) == 4 * pieces["length"].sum() <= 4 * 4096
        assert list(pieces["offset"]) == [0, *pieces["length"].cumsum()[:-1]]


def test_stages_take_odd_and_empty_tables(spark, sf0001):
    schema = spark.read.parquet(f"{sf0001}/documents.parquet").schema
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "one text", None, "a", 8), (3, "one text", None, "a", 8)]
    odd = spark.createDataFrame(rows, schema)
    for docs, kept in ((odd, 2), (odd.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, sf0001)
            assert docs.columns == schema.names
        assert docs.count() == kept
        assert corpus_pipeline.pack_sequences(spark, docs, sf0001).count() == kept
