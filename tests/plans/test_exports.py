import json
from pathlib import Path
from urllib.parse import urlparse

import pytest

from rooftree.plans.exports import duckdb_sql as sql
from rooftree.plans.exports import queries
from rooftree.plans.exports.documents import (
    DOCUMENTS_TABLE,
    SOURCE_TABLES,
    publish_documents,
)
from rooftree.sources.data_folder import create_scratch_store
from tests.builders import table
from tests.compare import assert_matches_sql, parametrize_queries


@parametrize_queries(
    {
        queries.archive_snapshots_csv: sql.RESTORED_ARCHIVE_SQL,
        queries.publish_listing_documents: sql.LISTING_DOCUMENTS_SQL,
    }
)
def test_query_matches_sql(spark, any_dir, query, statement):
    assert_matches_sql(query(spark, any_dir), statement, any_dir)


def test_publish_documents_writes_json_lines_and_replaces_previous_export(
    spark, small_dir
):
    store = create_scratch_store(spark, small_dir, *SOURCE_TABLES)
    document_count = publish_documents(store).count()
    publish_documents(store)
    [folder] = store.current().folders(DOCUMENTS_TABLE)
    lines = [
        line
        for path in Path(urlparse(folder).path).glob("*.json")
        for line in path.read_bytes().splitlines()
    ]
    assert (
        len({json.loads(line)["id_listing_tm"] for line in lines})
        == len(lines)
        == document_count
    )
