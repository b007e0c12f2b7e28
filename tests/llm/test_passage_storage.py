"""What the search for repeated passages leaves on disk. All texts are made up for the tests."""

import random
import time

from kibitz.llm import suffix_index
from kibitz.llm.storage import stored


def _shuffle_blocks(spark):
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {b for b in blocks.mkString(" ").split() if b.startswith("shuffle_")}


def test_stored_steps_leave_no_shuffle_files(spark):
    before = _shuffle_blocks(spark)
    rows = stored(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count(), "counts")
    deadline = time.time() + 20
    while _shuffle_blocks(spark) - before and time.time() < deadline:
        time.sleep(0.2)
    assert not _shuffle_blocks(spark) - before
    assert rows.count() == 7


def test_a_common_phrase_alone_needs_no_closer_look(spark):
    rng = random.Random(8)

    def noise():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=90))

    docs = spark.createDataFrame([(i, f"{noise()} for the benefit of all concerned {noise()}") for i in range(20)],
                                 "doc_id long, text string")
    assert suffix_index.SuffixIndex(spark, 100, 4).add(docs).count() == 0
