from __future__ import annotations

import duckdb
import pytest

from lossline.llm.corpus import SCHEMAS
from lossline.sources.tables import table_path


@pytest.fixture(scope="session")
def corpus_db(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection
