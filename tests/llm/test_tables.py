"""How texts travel to Python workers, and where intermediate tables are kept."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from velodock.llm import scoring
from velodock.llm.tables import BATCH_BYTES, stored
from velodock.llm.words import unpacked


def test_long_texts_travel_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.num_rows])], names=["n"])

    texts = spark.range(0, 48, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text"))
    seen = [row.n for row in stored(texts.mapInArrow(sizes, "n long"), "batch-sizes").collect()]
    assert sum(seen) == 48
    assert max(seen) <= BATCH_BYTES // (1 << 20) + 1
    assert spark.conf.get(setting) == before


def test_blocks_fill_over_small_batches(monkeypatch):
    monkeypatch.setattr(scoring, "BLOCK_BYTES", 1000)
    docs = pa.table({"id": [str(i) for i in range(200)], "text": ["word " * 10] * 200, "fold": pa.array([i % 10 for i in range(200)], pa.int32())})
    blocks = [b.to_pylist()[0] for b in scoring._blocks(iter(docs.to_batches(max_chunksize=5)))]
    for tuning in (True, False):
        ids = [int(i) for b in blocks if b["tuning"] == tuning for i in b["ids"]]
        assert ids == [i for i in range(200) if (i % 10 == scoring.TUNING) == tuning]
    assert all((unpacked(b["lengths"], np.uint32) == 11).all() for b in blocks)
    # 10,000 bytes of text fill ten blocks; each kind of document may leave one more.
    assert len(blocks) <= 12


def test_scores_do_not_wait_for_the_callers_batch_size(documents):
    scored = scoring.score_documents(documents([(i, f"a b c{i}", "s") for i in range(20)]))
    # A Python step left in the plan would run in batches as large as the session allows.
    assert "MapInArrow" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 20
