"""Task retry tests for operators that write files, number rows or aggregate counts. Each input task fails once."""

import pytest

from groovelake.llm.lattice import Pieces
from groovelake.llm.lm_scoring import AdaptationConfig, score_documents
from groovelake.llm.simhash import near_duplicate_groups
from groovelake.llm.warc import read_records
from groovelake.llm.warc_writer import write_archives
from groovelake.sinks.lake import Lake
from tests.llm.support import make_df, generate_text
from tests.support.compare import assert_same_rows, rows_of
from tests.support.concurrent import side_by_side
from tests.test_retries import fail_first_attempt


def archived(docs):
    path = (Lake(docs.sparkSession).root / "archives").path
    write_archives(docs, path, "doc_id", "doc_id", "text")
    return (
        read_records(docs.sparkSession, path)
        .filter("record_type <> 'warcinfo'")
        .drop("archive")
    )


def scored(docs):
    return score_documents(
        docs,
        Pieces.from_scores({"▁ba": -1, "de": -2}),
        adaptation=AdaptationConfig(rounds=1),
    )


@pytest.mark.parametrize("operator", [archived, scored, near_duplicate_groups])
@side_by_side
def test_task_retries_do_not_change_results(spark, operator):
    docs = make_df(
        spark, [(doc_id, generate_text(doc_id % 20, 30)) for doc_id in range(60)]
    )
    assert_same_rows(
        rows_of(operator(fail_first_attempt(docs))), rows_of(operator(docs))
    )
