from datetime import date

import pytest
from pyspark.errors import AnalysisException

from footfall.functions.times import utc_ms
from footfall.jobs.chain import PipelinePaths, run_cycle
from footfall.jobs.features import (
    save_features,
    save_vocabulary,
    vectorise_with_saved_vocabulary,
)
from footfall.operators.logs import flatten_visits
from footfall.plans.features import topic_to_features
from footfall.sources.schemas import TOPIC_RECORDS_SCHEMA, WEB_LOGS_SCHEMA
from tests.helpers import (
    VISITS_SCHEMA,
    assert_same_rows,
    make_df,
    write_table,
)


def make_visits_df(spark, **domains_by_user):
    rows = [
        (uid, 0, domain)
        for uid, domains in domains_by_user.items()
        for domain in domains
    ]
    return make_df(spark, rows, VISITS_SCHEMA)


def test_flatten_visits_keeps_null_elements_and_drops_null_arrays(spark):
    web_logs = [("u", [None, (1, None)]), ("v", []), ("w", None), (None, [(None, "x")])]
    expected = [("u", None, None), ("u", 1, None), (None, None, "x")]
    assert_same_rows(
        flatten_visits(make_df(spark, web_logs, WEB_LOGS_SCHEMA)), expected
    )


def test_new_visits_do_not_change_saved_vocabulary_indices(spark, tmp_path):
    save_vocabulary(
        make_visits_df(spark, u="bba", v="ccc"), f"{tmp_path}/saved", size=2
    )
    new_visits_df = make_visits_df(spark, u="aaaaac", w=[None])
    actual_df = vectorise_with_saved_vocabulary(new_visits_df, f"{tmp_path}/saved")
    assert_same_rows(actual_df, [("u", [0, 1], 5), ("w", [0, 0], 1)])
    with pytest.raises(AnalysisException, match="already exists"):
        save_vocabulary(new_visits_df, f"{tmp_path}/saved")
