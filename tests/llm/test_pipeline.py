import os

from pyspark.sql import functions as F

import corpus_pipeline
from crumbline.llm.tables import read_documents, saved


def test_each_stage_hands_on_documents_and_the_mix_keeps_its_order(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_documents(spark, data_dir)
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns, name
        sizes.append(docs.count())
    # Filters keep most documents; the mix takes half as many words again.
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > sizes[0] / 2
    assert docs.groupBy("doc_id").count().agg(F.max("count")).first()[0] == 2

    rows = corpus_pipeline.write_tokens(spark, docs, data_dir).orderBy("start").collect()
    assert len(rows) == sizes[-1] and all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:]))
    last = {}
    gaps = [k - last[r.doc_id] for k, r in enumerate(rows) if last.setdefault(r.doc_id, k) != k]
    assert min(gaps) > len(rows) / 20
    # Sources take turns: no long stretch is of one source alone.
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    stretch = max(len(set(source[r.doc_id] for r in rows[k : k + 50])) == 1 for k in range(0, len(rows) - 50, 50))
    assert not stretch
