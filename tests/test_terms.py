import datetime as dt

import pandas as pd
import pytest

from tests.oracle import assert_same, duck
from tributary.plans import terms


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize(
    "query, sql, columns",
    [
        (terms.top_terms_extent, terms.TOP_TERMS_EXTENT_SQL, ["min_refresh_date", "max_refresh_date", "records"]),
        (terms.top_terms_daily, terms.TOP_TERMS_DAILY_SQL, ["refresh_date", "term", "search_rank"]),
        (terms.term_market_reach, terms.TERM_MARKET_REACH_SQL, None),
        (terms.term_rank_movements, terms.TERM_RANK_MOVEMENTS_SQL, None),
        (terms.term_entity_gazetteer, terms.TERM_ENTITY_GAZETTEER_SQL, ["term", "ent"]),
        (terms.entity_trend_report, terms.ENTITY_TREND_REPORT_SQL, ["refresh_date", "term", "search_rank", "ent", "ttl"]),
        (terms.entity_label_counts, terms.ENTITY_LABEL_COUNTS_SQL, ["ent", "n"]),
        (terms.term_entity_share_by_day, terms.TERM_ENTITY_SHARE_BY_DAY_SQL, ["refresh_date", "ent", "n", "share"]),
    ],
    ids=lambda x: getattr(x, "__name__", None) or "",
)
def test_matches_checking_sql(spark, sf001, con, query, sql, columns):
    assert_same(query(spark, sf001), con, sql, columns)


def test_report_order(spark, sf001):
    rows = terms.entity_trend_report(spark, sf001).collect()
    keys = [(-r.ttl, -r.refresh_date.toordinal(), r.search_rank, r.term) for r in rows]
    assert keys == sorted(keys)
    daily = terms.top_terms_daily(spark, sf001).collect()
    keys = [(-r.refresh_date.toordinal(), r.search_rank, r.term) for r in daily]
    assert keys == sorted(keys)


def test_movements_compare_with_the_list_before(spark, tmp_path):
    day = lambda n: dt.date(2024, 5, n)
    # Made-up lists of three dates; "b" skips one, " b" is another term.
    rows = [(day(1), "a", 1), (day(1), "b", 2), (day(4), "a", 3), (day(4), "a", 2), (day(9), "b", 1), (day(9), " b", 2), (day(9), "a", 3), (day(9), "a", 3)]
    spark.createDataFrame(rows, "refresh_date date, term string, rank long").write.parquet(f"{tmp_path}/search_terms.parquet")
    found = {tuple(r) for r in terms.term_rank_movements(spark, str(tmp_path)).collect()}
    assert found == {
        (day(1), "a", 1, None, None, None, None), (day(1), "b", 2, None, None, None, None), (day(4), "a", 2, day(1), 1, -1, day(1)),
        (day(9), "b", 1, day(4), None, None, day(1)), (day(9), " b", 2, day(4), None, None, None), (day(9), "a", 3, day(4), 2, -1, day(4)),
    }
