"""End-to-end tests for the corpus pipeline and contract tests for row-wise operators. All credentials are fake."""

import random

import numpy as np
import pytest

import corpus_pipeline
from ebbwatch.llm.batches import SLICE_SIZE
from ebbwatch.llm.bpe import encode
from ebbwatch.llm.main_text import extract_main_text
from ebbwatch.llm.personal_data import find_personal_data
from ebbwatch.llm.quality import assess_quality
from ebbwatch.llm.queries import BYTE_TOKENIZER
from ebbwatch.llm.secret_scan import find_secrets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, load_reference_tokenizer, prose
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    get_physical_plan,
    to_records,
)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write the input tables and return their directory and the expected output texts."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    clean = [prose(rng, 150) for _ in range(62)]
    texts = [
        *clean[:60],
        f"Home | Shop | Help\n{clean[60]}",
        f"{clean[61]} Use api_key='s3cr3tValue' here.",
    ]
    texts += [clean[0], f"{clean[1]} More.", "spam " * 90, *EDGE_CASE_TEXTS]
    texts += [f"{prose(rng, 80)} You zwerp, you quonk." for _ in range(20)]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'en' as lang", "'web' as source", "bigint(length(text)) as n_chars"
    )
    docs_df.coalesce(2).write.parquet(str(data_dir / "documents.parquet"))
    docs_df.selectExpr("doc_id", "int(text like '%zwerp%') as toxic").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir), [*clean[:61], f"{clean[61]} Use api_key='[SECRET]' here."]


def test_pipeline_packs_only_clean_deduplicated_docs_and_tolerates_executor_loss(
    spark, corpus
):
    data_dir, expected = corpus
    packed_df = corpus_pipeline.run(spark, data_dir)
    reference = load_reference_tokenizer(BYTE_TOKENIZER)
    baseline = packed_df.toArrow()
    texts = {
        row["doc_id"]: reference.decode(np.frombuffer(row["ids"], "<u4")[:-1].tolist())
        for row in to_records(baseline)
    }
    assert texts == dict(enumerate(expected))
    simulate_executor_loss(spark)
    assert_same_rows(packed_df, baseline)


@pytest.mark.parametrize(
    ("stage", "rows"),
    list(zip(dict(corpus_pipeline.STAGES).values(), [0, 17, 9, 17, 17])),
)
def test_stages_handle_edge_cases_column_collisions_and_empty_input(
    spark, corpus, stage, rows
):
    edge_case_df = documents(
        spark, [*EDGE_CASE_TEXTS * 2, "no id"], [*range(8), *range(8), None]
    ).coalesce(1)
    docs_df = edge_case_df.selectExpr(
        "*",
        "0L as n_chars",
        "1 as own",
        "2 as kept",
        "3 as score",
        "4 as secrets",
        "5 as `a.b`",
    )
    result_df = stage(spark, docs_df, corpus[0])
    simulate_executor_loss(spark)
    assert len(result_df.toArrow()) == rows
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.pack_sequences
    assert len(stage(spark, docs_df.limit(0), corpus[0]).toArrow()) == 0


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (assess_quality, "kept"),
        (find_secrets, "secrets"),
        (find_personal_data, "personal_data"),
        (lambda df: encode(df, BYTE_TOKENIZER), "ids"),
        (
            lambda df: extract_main_text(
                df.withColumnsRenamed({"text": "html", "old": "text"})
            ),
            "old",
        ),
    ],
    ids=["quality", "secrets", "personal data", "tokens", "main text"],
)
def test_row_operators_preserve_other_columns_and_do_not_shuffle(
    spark, operator, added
):
    """Check that identical texts give identical results before and after a text that fills a whole batch slice."""
    texts = [*EDGE_CASE_TEXTS, "é <p>token=s3cr3tValue for a@b.cd"]
    docs_df = documents(
        spark, [*texts, f"{'é' * 40} " * (SLICE_SIZE // 80), *texts]
    ).coalesce(1)
    docs_df = docs_df.selectExpr("*", f"'stale' as {added.upper()}", "7 as `a.b`").drop(
        "doc_id"
    )
    rows = to_records(operator(docs_df))
    assert len(rows) == 19 and all(
        row["a.b"] == 7 and "stale" not in row.values() for row in rows
    )
    assert rows[:9] == rows[10:]
    assert (
        "Exchange" not in get_physical_plan(operator(docs_df))
        and to_records(operator(docs_df.limit(0))) == []
    )
