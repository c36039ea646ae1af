"""Compare query results with their reference SQL on sample tables and edge-case rows."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chunkwell.llm import exact_dedup, fill_in_middle, licenses, personal_data
from tests.llm.corpus import DOCUMENT_SCHEMA, documents, make_edge_case_documents
from tests.support import Tables

SQL_CASES = [
    (personal_data.personal_data_spans, personal_data.PATTERN_SPANS_SQL),
    (exact_dedup.exact_duplicates, exact_dedup.EXACT_DUPLICATES_SQL),
    (licenses.license_findings, licenses.NAMED_LICENSES_SQL),
    (fill_in_middle.infilling_round_trip, fill_in_middle.INFILLING_SQL),
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> Tables:
    # The address and numbers are synthetic test data.
    contacts = "😀 1.2.3.4@a.test 1.2.3.256 +1 (202) 555-0142, "
    contacts += "4111-1111-1111-1111 x 4111111111111112"
    notices = "MIT_license mit\nLICENSE, émit license <S> general general public license Apache"
    rows = make_edge_case_documents() + documents([contacts, notices, "license"])
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return Tables(folder)


@pytest.mark.parametrize("corpus", ["odd_corpus", "sample"])
@pytest.mark.parametrize(
    "query, statement", SQL_CASES, ids=[query.__name__ for query, _ in SQL_CASES]
)
def test_query_matches_reference_sql(request, spark, corpus, query, statement):
    tables = request.getfixturevalue(corpus)
    expected = tables.sql(statement)
    rows = query(spark, tables.path).select(*expected.column_names).collect()
    assert Counter(rows) == Counter(tuple(row.values()) for row in expected.to_pylist())
