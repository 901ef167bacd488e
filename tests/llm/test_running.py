"""Tests for running the operators from the command line and under executor loss."""

from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow.parquet as pq

from tests.llm.corpus import sort_rows
from tests.support import simulate_executor_loss
from watchtally.llm import queries
from watchtally.llm.__main__ import main


def test_cli_writes_query_result_to_directory(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    main(["article_texts", str(data_dir), str(tmp_path / "out")])
    assert len(pq.read_table(tmp_path / "out")) == len(
        pq.read_table(data_dir / "pages.parquet")
    )


def test_positions_and_components_are_deterministic_under_executor_loss(
    spark, data_root
):
    failure_sensitive_queries = [
        queries.stored_tokens,
        queries.packed_pieces,
        queries.duplicate_components,
    ]

    def run_query(query) -> list[tuple]:
        return sort_rows(query(spark.newSession(), str(data_root / "sf0.001")))

    with ThreadPoolExecutor(len(failure_sensitive_queries)) as pool:
        baseline = list(pool.map(run_query, failure_sensitive_queries))
        futures = [pool.submit(run_query, query) for query in failure_sensitive_queries]
        while wait(futures, timeout=1).not_done:
            simulate_executor_loss(spark)
    assert [future.result() for future in futures] == baseline
