"""Test that corpus results are unchanged when shuffle files are lost partway through the final stage."""

import pytest
from pyspark.sql import functions as F

from seamline.llm.exact_dedup import drop_exact_duplicates
from seamline.llm.packing import pack_pieces
from seamline.llm.quality import keep_good_documents
from tests.llm.support import make_documents, make_text
from tests.support import assert_rows_equal
from tests.test_lost_executors import collect_with_executor_loss


def packed_by_size(docs):
    return pack_pieces(
        docs.select("doc_id", F.lit(0).alias("piece"), F.col("n_chars").alias("length"))
    )


@pytest.mark.parametrize(
    "operator", [keep_good_documents, drop_exact_duplicates, packed_by_size]
)
def test_executor_loss_does_not_drop_duplicate_or_change_rows(settings, operator):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    texts = [make_text(n, 45 + n % 40) if n % 3 else make_text(0) for n in range(300)]
    result_df = operator(
        make_documents(texts, ["hot", "hot", "other", None]).repartition(5, "doc_id")
    )
    assert_rows_equal(collect_with_executor_loss(result_df), result_df)
