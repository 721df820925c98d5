import pytest

from tradelake.plans import census_reports as cr
from tests.support import assert_same, oracle

CASES = [
    (cr.country_volume, cr.COUNTRY_VOLUME_SQL),
    (cr.log_value, cr.LOG_VALUE_SQL),
    (cr.commodity_totals, cr.COMMODITY_TOTALS_SQL),
    (cr.monthly_import_trend, cr.MONTHLY_IMPORT_TREND_SQL),
    (cr.top_commodities, cr.TOP_COMMODITIES_SQL),
    (cr.top_partners, cr.TOP_PARTNERS_SQL),
    (cr.state_volume, cr.STATE_VOLUME_SQL),
    (cr.port_volume, cr.PORT_VOLUME_SQL),
    (cr.trade_revisions, cr.TRADE_REVISIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), oracle(data_dir, sql))


def test_revisions_found(spark, sf):
    assert cr.trade_revisions(spark, sf).count() > 0
