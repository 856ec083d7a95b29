"""Tables that steps hand on to each other."""

import os
import time

from municast.llm.text import stored


def test_shuffled_rows_of_a_stored_table_leave_the_disk(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {n for n in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in n and n.endswith(".data")}
    before = shuffled()
    df = spark.range(1000).repartition(3, "id")
    assert stored(df, "test/rows").count() == 1000
    end = time.time() + 10
    # The count's own shuffle has one row per task.
    large = lambda: [n for n in shuffled() - before if os.path.getsize(n) > 1000]
    while large() and time.time() < end:
        time.sleep(0.1)
    assert not large()
