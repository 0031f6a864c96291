from pyspark.sql.functions import col

from tests.llm.corpora import create_df, with_conflicting_columns
from tests.support.compare import assert_rows
from threadmill.llm.id_masks import prefilter_by_ids, exclude_ids

MASKED_IDS = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**40, 2**63 - 1]
UNMASKED_IDS = [None, *(i for i in range(-200, 200) if i not in MASKED_IDS)]


def tables(spark):
    df = with_conflicting_columns(
        create_df(
            spark, [(i,) for i in MASKED_IDS * 2 + UNMASKED_IDS], "doc_id BIGINT"
        ),
        "block",
        "mask",
    )
    return (
        df,
        col("doc_id"),
        create_df(spark, [(i,) for i in [*MASKED_IDS * 2, None]], "id BIGINT"),
    )


def test_exclude_ids_removes_exactly_the_masked_ids(spark, either_plans):
    df, key, ids_df = tables(spark)
    filtered_df = exclude_ids(df, key, ids_df)
    assert filtered_df.columns == df.columns
    assert_rows(filtered_df.select("doc_id"), [(i,) for i in UNMASKED_IDS])


def test_prefilter_keeps_all_matching_rows_regardless_of_mask_count(
    spark, either_plans
):
    candidate_ids = [row.doc_id for row in prefilter_by_ids(*tables(spark)).collect()]
    assert sorted(i for i in candidate_ids if i in MASKED_IDS) == sorted(MASKED_IDS * 2)
    assert len(candidate_ids) < 3 * len(MASKED_IDS)
