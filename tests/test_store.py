"""Tests that a store commits a step's writes atomically and exactly once, keeping reads consistent."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from skyherald.sources.files import FileSystem
from skyherald.sources.tables import literal_table

SCHEMA = "id bigint, word string"


@pytest.fixture
def words(spark):
    return lambda *rows: literal_table(spark, rows, SCHEMA)


def test_exactly_one_concurrent_writer_claims_commit(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    for writer_id in range(8):
        fs.write_text(f"{fs.root}/{writer_id}", str(writer_id))
    with ThreadPoolExecutor(8) as pool:
        claim_results = list(
            pool.map(
                lambda writer_id: fs.claim(
                    f"{fs.root}/{writer_id}", f"{fs.root}/commit"
                ),
                range(8),
            )
        )
    assert sum(claim_results) == 1 and fs.read_text(f"{fs.root}/commit") == str(
        claim_results.index(True)
    )
