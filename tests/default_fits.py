"""Run the queries that boost 300 trees, and store their results for the tests of model quality.

They take minutes, so the test session starts this module as a process of its own and goes on meanwhile.
"""

from __future__ import annotations

import sys
from functools import partial

from lossline.plans import models
from lossline.runtime.parallel import run_concurrently
from lossline.runtime.session import build_session

QUERIES = (models.train_and_score, models.boosted_trees, models.masked_benchmark)


def main(data_dir, folder):
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": f"{folder}/checkpoints",
        "spark.log.level": "ERROR",
    }
    spark = build_session("lossline default fits", settings)

    def store(query):
        query(spark, data_dir).write.parquet(f"{folder}/{query.__name__}")

    run_concurrently(spark, *[partial(store, query) for query in QUERIES])


if __name__ == "__main__":
    main(*sys.argv[1:])
